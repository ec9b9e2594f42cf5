"""Removes word passages that an earlier document has already.

Any `window` consecutive words that two documents share hold an aligned anchor:
a shorter run of words that begins, in both, at a place of a difference cover.
The cover (0, 1, 3) modulo 7 has, for any two offsets, a shift that brings both
onto it, so hashing the runs at three of seven places finds every match. Only
windows around anchors that several documents hold are then hashed in full,
and each takes note of the smallest document that has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campusflow.llm.blocks import Block, answered, bucket_count, dealt, each_block, held, joined, pack
from campusflow.llm.words import Words, covered, distinct, runs
from campusflow.workspace import Workspace

WINDOW = 13
PERIOD = 7
COVER = np.array([True, True, False, True, False, False, False])
SHORT = np.uint64(0xFFFFFFFF)


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run that begins at a place of the cover."""
    at, hashes = words.windows(window - PERIOD + 1)
    chosen = COVER[(at - words.first[words.row[at]]) % PERIOD]
    return at[chosen], hashes[chosen]


def in_several(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which hashes occur with more than one key, where `keys` ascend."""
    order = np.argsort(hashes, kind="stable")
    h, k = hashes[order], keys[order]
    first = np.concatenate([[True], h[1:] != h[:-1]]) if len(h) else np.zeros(0, bool)
    group = np.cumsum(first) - 1
    ends = np.append(np.flatnonzero(first)[1:], len(h)) - 1
    out = np.zeros(len(h), bool)
    out[order] = (k[first] != k[ends])[group] if len(h) else out
    return out


def code(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32 bits of each hash, as an anchor is known in the exchange."""
    return (hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashes & SHORT


def remove_shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, workspace: Workspace | None = None) -> DataFrame:
    """Each document's `n_words`, `n_removed` and `kept_text`.

    A word goes if it lies in a run of `window` words (`window` from 10 to 64) that
    also begins in a document with a smaller key. Kept words are joined by one
    space. Null and empty texts keep nothing; documents with a null key come
    after all others; documents with the same key don't take from each other.
    """
    ws = workspace or Workspace(docs.sparkSession)
    blocks = pack(docs, ws, key, text)
    buckets = bucket_count(blocks)

    def send_anchors(block: Block, _):
        codes = distinct(code(anchors(block.chunk.words(), window)[1], buckets))
        yield dealt(block.number, codes >> np.uint64(32), codes=(codes & SHORT).astype(np.uint32))

    def in_other_blocks(rows):
        sizes = [len(r["codes"]) // 4 for r in rows]
        codes = joined([r["codes"] for r in rows], "u4")
        order = np.sort(codes)
        again = held(codes, order[1:][order[1:] == order[:-1]])
        for row, end, size in zip(rows, np.cumsum(sizes), sizes):
            part = slice(end - size, end)
            if again[part].any():
                yield {"block": row["block"], "anchors": (codes[part][again[part]] | np.uint64(row["bucket"]) << np.uint64(32)).tobytes()}

    def send_windows(block: Block, row):
        words = block.chunk.words()
        at, hashes = anchors(words, window)
        shared = held(code(hashes, buckets), joined(row["anchors"], "u8")) | in_several(hashes, block.keys[words.row[at]])
        near = covered(len(words.starts), np.maximum(at[shared] - PERIOD + 1, 0), at[shared] - np.maximum(at[shared] - PERIOD + 1, 0) + 1)
        starts, hashes = words.windows(window)
        hashes = hashes[near[starts]]
        firsts, where = np.unique(hashes, return_index=True)  # keys ascend, so the first has the smallest
        keys = block.keys[words.row[starts[near[starts]][where]]]
        yield dealt(block.number, firsts % np.uint64(buckets), windows=firsts, keys=keys)

    def in_earlier_documents(rows):
        sizes = [len(r["windows"]) // 8 for r in rows]
        hashes, keys = joined([r["windows"] for r in rows], "u8"), joined([r["keys"] for r in rows], "i8")
        order = np.lexsort((keys, hashes))
        first = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
        smallest = np.empty(len(keys), np.int64)
        smallest[order] = keys[order][first][np.cumsum(first) - 1]
        for row, end, size in zip(rows, np.cumsum(sizes), sizes):
            part = slice(end - size, end)
            if (later := keys[part] > smallest[part]).any():
                yield {"block": row["block"], "windows": hashes[part][later].tobytes()}

    def remove(block: Block, row):
        words = block.chunk.words()
        starts, hashes = words.windows(window)
        own = block.keys[words.row[starts]]
        _, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        gone = held(hashes, joined(row["windows"], "u8")) | (own > own[where][which] if len(own) else np.zeros(0, bool))
        gone = covered(len(words.starts), starts[gone], window)
        texts = kept_words(words, ~gone)
        total = np.concatenate([[0], np.cumsum(gone)])
        yield pa.RecordBatch.from_arrays([block.key_column(), pa.array(words.counts, pa.int64()), pa.array(total[words.first[1:]] - total[words.first[:-1]], pa.int64()), pa.array(texts, pa.string())], names=[key, "n_words", "n_removed", "kept_text"])

    shared = answered(each_block(blocks, send_anchors, "bucket int, block long, codes binary"), in_other_blocks, "anchors binary")
    windows = each_block(blocks.join(shared, "block", "left"), send_windows, "bucket int, block long, windows binary, keys binary")
    earlier = answered(windows, in_earlier_documents, "windows binary")
    return each_block(blocks.join(earlier, "block", "left"), remove, f"`{key}` long, n_words long, n_removed long, kept_text string")


def kept_words(words: Words, kept: np.ndarray) -> list[str]:
    """The kept words of each text, joined by one space."""
    starts, sizes = words.starts[kept], words.ends[kept] - words.starts[kept] + 1
    data = np.append(words.chunk.data, np.uint8(32))[runs(starts, sizes)]
    ends = np.cumsum(sizes)
    data[ends - 1] = 32
    first = np.concatenate([[0], np.cumsum(kept)])[words.first]
    at = np.concatenate([[0], ends])[first].tolist()
    joined_words = data.tobytes()
    return [joined_words[a : max(a, b - 1)].decode() for a, b in zip(at, at[1:])]
