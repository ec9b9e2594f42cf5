"""Removes byte strings that occur earlier in the corpus.

Equal strings of LENGTH bytes pick the same anchors: grams of GRAM bytes whose
hash is the smallest in the string. So it is enough to compare what surrounds
equal anchors. An anchor's surroundings reach as far as any string that picks
it. Where they are equal as a whole, the later ones are covered at once, by
hash. The first of each kind goes on to a suffix array of the anchors with the
same gram: sorted by what follows, neighbours' common prefixes form a tree of
intervals, which a stack finds in one scan. In each interval, sorting by what
stands before the anchor tells how far left its members agree with an earlier
one. Where the left sides differ, a maximal repeat ends, and the interval holds
all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campusflow.llm.blocks import Block, answered, bucket_count, dealt, each_block, joined, pack
from campusflow.llm.words import BYTE_CODES, Chunk, _powers, covered, mix, runs
from campusflow.workspace import Workspace

LENGTH = 100
GRAM = 32
#: Places of a gram in a string of LENGTH bytes.
PLACES = LENGTH - GRAM + 1


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every `width` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


class Anchors:
    """Places of a chunk's anchors, a hash of each one's gram and one of its surroundings."""

    def __init__(self, chunk: Chunk):
        data, n = chunk.data, len(chunk.data)
        self.at = np.zeros(0, np.int64)
        if n >= LENGTH:
            base, size = 0x9E3779B97F4A7C15, 1 << max(16, int(n + 1).bit_length())
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(BYTE_CODES[data] * _powers(base, size)[:n], out=sums[1:])
            back = _powers(pow(base, -1, 1 << 64), size)
            grams = mix((sums[GRAM:] - sums[:-GRAM]) * back[: n - GRAM + 1]) | np.uint64(1)
            least = _sliding(grams, PLACES, np.minimum)
            for end in chunk.offsets[1:-1]:  # strings across texts pick nothing
                least[max(0, end - LENGTH + 1) : end] = 0
            padded = np.concatenate([np.zeros(PLACES - 1, np.uint64), least, np.zeros(PLACES - 1, np.uint64)])
            self.at = np.flatnonzero(grams == _sliding(padded, PLACES, np.maximum))
        row = np.searchsorted(chunk.offsets, self.at, "right") - 1
        self.row = row
        self.left = np.maximum(self.at - (PLACES - 1), chunk.offsets[row])
        self.right = np.minimum(self.at + LENGTH, chunk.offsets[row + 1])
        if len(self.at):
            self.grams = grams[self.at]
            sides = (self.at - self.left).astype(np.uint64) << np.uint64(32) | (self.right - self.at).astype(np.uint64)
            self.around = mix((sums[self.right] - sums[self.left]) * back[self.left] + sides * np.uint64(0xD6E8FEB86659FD93))
        else:
            self.grams = self.around = np.zeros(0, np.uint64)

    def first_of_each(self) -> np.ndarray:
        """Whether an anchor is the first of the chunk with its surroundings."""
        out = np.zeros(len(self.at), bool)
        out[np.unique(self.around, return_index=True)[1]] = True
        return out


def _common(a: int, b: int, bits: int) -> int:
    """Bytes that two strings of `bits` bits, held as numbers, share at their beginning."""
    return (bits - (a ^ b).bit_length()) // 8


Anchor = tuple[int, int, int, int, tuple[int, int]]  # right side, its length, left side reversed, its length, place


def repeats(anchors: list[Anchor], length: int = LENGTH) -> Iterator[tuple[int, list[Anchor]]]:
    """Intervals of the common-prefix tree over anchors with the same gram: bytes that all members share to the right, and the members."""
    anchors = sorted(anchors)
    bits = 8 * LENGTH
    stack = [(0, 0)]  # common bytes, first member
    for i in range(1, len(anchors) + 1):
        shared = min(_common(anchors[i - 1][0], anchors[i][0], bits), anchors[i - 1][1], anchors[i][1]) if i < len(anchors) else 0
        first = i - 1
        while stack[-1][0] > shared:
            depth, first = stack.pop()
            yield depth, anchors[first:i]
        if shared > stack[-1][0]:
            stack.append((shared, first))


def covers(anchors: list[Anchor], length: int = LENGTH) -> Iterator[tuple[tuple[int, int], int, int]]:
    """Place, bytes to the left and bytes to the right of each anchor's strings of `length` bytes or more that an earlier anchor has too."""
    bits = 8 * (PLACES - 1)
    for right, members in repeats(anchors, length):
        members = sorted(members, key=lambda a: (a[2], a[3]))
        for run in (members, members[::-1]):
            earlier: list[Anchor] = []  # the nearest earlier anchor agrees furthest to the left
            for anchor in run:
                while earlier and earlier[-1][4] > anchor[4]:
                    earlier.pop()
                if earlier:
                    left = min(_common(earlier[-1][2], anchor[2], bits), earlier[-1][3], anchor[3])
                    if left + right >= length:
                        yield anchor[4], left, right
                earlier.append(anchor)


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", workspace: Workspace | None = None) -> DataFrame:
    """Each document's `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and `kept` bytes.

    A byte of a text's UTF-8 form goes if it lies in a string of LENGTH bytes
    that also begins earlier: in a document with a smaller key, or further
    ahead in the same one. What is left may be cut within a character, so it is
    binary. Null and empty texts have no bytes; documents with a null key come
    after all others.
    """
    ws = workspace or Workspace(docs.sparkSession)
    blocks = pack(docs, ws, key, text)
    buckets = bucket_count(blocks)

    def send(block: Block, _):
        found = Anchors(block.chunk)
        first = found.first_of_each()
        grams = found.grams[first]
        yield dealt(block.number, (grams >> np.uint64(32)) % np.uint64(buckets), grams=grams.astype(np.uint32), around=found.around[first], keys=block.keys[found.row[first]], at=found.at[first].astype(np.uint32))

    def compare(rows):
        sizes = [len(r["at"]) // 4 for r in rows]
        grams, around = joined([r["grams"] for r in rows], "u4"), joined([r["around"] for r in rows], "u8")
        keys, at = joined([r["keys"] for r in rows], "i8"), joined([r["at"] for r in rows], "u4")
        order = np.lexsort((at, keys, around, grams))
        new_gram = np.concatenate([[True], grams[order][1:] != grams[order][:-1]])
        new_kind = new_gram | np.concatenate([[True], around[order][1:] != around[order][:-1]])
        kinds = np.add.reduceat(new_kind, np.flatnonzero(new_gram))[np.cumsum(new_gram) - 1]
        known, open_ = np.empty(len(at), bool), np.empty(len(at), bool)
        known[order], open_[order] = ~new_kind, new_kind & (kinds > 1)
        for row, end, size in zip(rows, np.cumsum(sizes), sizes):
            part = slice(end - size, end)
            if (known[part] | open_[part]).any():
                yield {"block": row["block"], "known": at[part][known[part]].tobytes(), "open": at[part][open_[part]].tobytes(), "grams": (grams[part][open_[part]] | np.uint64(row["bucket"]) << np.uint64(32)).tobytes()}

    def send_sides(block: Block, row):
        data, at, grams = block.chunk.data, joined(row["open"], "u4").astype(np.int64), joined(row["grams"], "u8")
        if not len(at):
            return
        text_row = np.searchsorted(block.chunk.offsets, at, "right") - 1
        left = np.minimum(at - block.chunk.offsets[text_row], PLACES - 1)
        right = np.minimum(block.chunk.offsets[text_row + 1] - at, LENGTH)
        width = PLACES - 1 + LENGTH
        padded = np.concatenate([np.zeros(PLACES - 1, np.uint8), data, np.zeros(LENGTH, np.uint8)])
        sides = padded[runs(at, np.full(len(at), width))].reshape(-1, width)
        place = np.arange(width) - (PLACES - 1)
        sides = np.where((place >= -left[:, None]) & (place < right[:, None]), sides, 0)
        packed = np.zeros(len(at), np.dtype([("gram", "u8"), ("key", "i8"), ("at", "u4"), ("left", "u1"), ("right", "u1"), ("sides", "u1", width)]))
        packed["gram"], packed["key"], packed["at"], packed["left"], packed["right"], packed["sides"] = grams, block.keys[text_row], at, left, right, sides
        yield dealt(block.number, grams >> np.uint64(32), sides=packed)

    def scan(rows):
        kind = np.dtype([("gram", "u8"), ("key", "i8"), ("at", "u4"), ("left", "u1"), ("right", "u1"), ("sides", "u1", PLACES - 1 + LENGTH)])
        home, found = {}, {r["block"]: [] for r in rows}
        anchors = []
        for row in rows:
            part = np.frombuffer(row["sides"], kind)
            before, after = part["sides"][:, PLACES - 2 :: -1].tobytes(), np.ascontiguousarray(part["sides"][:, PLACES - 1 :]).tobytes()
            for i, (gram, key_, at, left, right) in enumerate(zip(*(part[n].tolist() for n in ("gram", "key", "at", "left", "right")))):
                home[key_, at] = row["block"]
                anchors.append((gram, (int.from_bytes(after[i * LENGTH : (i + 1) * LENGTH]), right, int.from_bytes(before[i * (PLACES - 1) : (i + 1) * (PLACES - 1)]), left, (key_, at))))
        anchors.sort(key=lambda a: a[0])
        for _, group in groupby(anchors, lambda a: a[0]):
            for place, left, right in covers([a for _, a in group]):
                found[home[place]].append((place[1] - left, left + right))
        for number, spans in found.items():
            if spans:
                yield {"block": number, "spans": np.array(sorted(set(spans)), np.int64).tobytes()}

    def remove(block: Block, row):
        chunk, found = block.chunk, Anchors(block.chunk)
        known = ~found.first_of_each()
        known[np.searchsorted(found.at, joined(row["known"], "u4"))] = True
        known &= found.right - found.left >= LENGTH
        spans = joined(row["spans"], "i8").reshape(-1, 2)
        starts = np.concatenate([found.left[known], spans[:, 0]])
        gone = covered(len(chunk.data), starts, np.concatenate([(found.right - found.left)[known], spans[:, 1]]))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = chunk.offsets[:-1][chunk.offsets[:-1] < len(gone)]
        begins[edges] |= gone[edges]
        total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[chunk.offsets])
        rest = chunk.data[~gone].tobytes()
        ends = np.cumsum(np.append(0, total(~gone))).tolist()
        columns = [pa.array(x, pa.int64()) for x in (np.diff(chunk.offsets), total(gone), total(begins))]
        yield pa.RecordBatch.from_arrays([block.key_column(), *columns, pa.array([rest[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    sent = each_block(blocks, send, "bucket int, block long, grams binary, around binary, keys binary, at binary")
    compared = ws.write(answered(sent, compare, "known binary, open binary, grams binary"), "compared")
    sides = each_block(blocks.join(compared, "block"), send_sides, "bucket int, block long, sides binary")
    scanned = answered(sides, scan, "spans binary")
    every = blocks.join(compared.select("block", "known"), "block", "left").join(scanned, "block", "left")
    return each_block(every, remove, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")
