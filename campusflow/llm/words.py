"""Vectorised views of text columns: bytes, words and hashed word windows.

A chunk holds the UTF-8 bytes of several texts side by side, so that one numpy
operation serves thousands of texts. Words are runs of bytes other than ASCII
white space (space, tab, line feed, vertical tab, form feed, carriage return);
they never reach across texts. Memory stays a small multiple of the chunk's
bytes, whose number is bounded except for a single text that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

_random = np.random.default_rng(20240229)
#: Random odd numbers: one for each byte value, and one for each place in a window.
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    """1, base, base², ... modulo 2**64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all of their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Chunk:
    """The UTF-8 bytes of some texts (a null counts as empty) and where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.size = len(offsets) - 1

    def words(self, lower: bool = False) -> "Words":
        """The chunk's words; with `lower`, A-Z counts as a-z."""
        data, n = self.data, len(self.data)
        solid = ~SPACE[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < n]
        begins[edges] |= solid[edges]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        last = edges[edges > 0] - 1
        ends[last] |= solid[last]
        return Words(self, np.flatnonzero(begins), np.flatnonzero(ends) + 1, lower)

    def spans_hash(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        codes = BYTE_CODES
        if lower:
            codes = codes.copy()
            codes[65:91] = codes[97:123]
        size = 1 << max(16, int(len(self.data) + 1).bit_length())
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * _powers(_BASE, size)[: len(self.data)], out=sums[1:])
        back = _powers(pow(_BASE, -1, 1 << 64), size)
        return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class Words:
    """Words of a chunk: byte spans, the row of each and a hash of each."""

    def __init__(self, chunk: Chunk, starts: np.ndarray, ends: np.ndarray, lower: bool):
        self.chunk, self.starts, self.ends = chunk, starts, ends
        self.first = np.searchsorted(starts, chunk.offsets)  # of each row, and the end
        self.counts = np.diff(self.first)
        self.row = np.repeat(np.arange(chunk.size), self.counts)
        self.hashes = chunk.spans_hash(starts, ends, lower)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of `length` words of one text."""
        return run_hashes(self.hashes, self.row, length)


def run_hashes(hashes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First index and hash of every run of `length` hashes of one row."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(length):
        h += hashes[k : n + k] * PLACE_CODES[k]
    at = np.flatnonzero(row[:n] == row[length - 1 :])
    return at, mix(h[at])


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Chunk]]:
    """Rows in runs of at most `most` bytes of text (or one longer text), with their chunk."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
        _, where, held = column.buffers()
        offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at), Chunk(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def covered(size: int, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Which of `size` places lie in a span of `length` places from one of `starts`."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; sorting beats numpy's hash table here."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def runs(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    ordered = np.sort(keys)
    again = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of `values` over rows that begin at `first[:-1]` and end at `first[1:]`."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "bui" else float)])
    return total[first[1:]] - total[first[:-1]]
