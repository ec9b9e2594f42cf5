"""Corpus blocks, and the exchange of keys between them.

Jobs that compare every window of every text can't afford a row for each
window. Here, texts are packed into blocks of a few megabytes, written once.
Each block sends its keys, distinct and packed into arrays, to the buckets
that they hash to; a bucket sees which keys several blocks hold and answers
those blocks. So a key reaches its bucket once for each block that holds it,
however many texts repeat it, and texts are never joined with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.words import Chunk, chunks
from campusflow.workspace import Workspace

BLOCK_BYTES = 3_000_000
#: Stands for a null key, which so comes after all others.
NO_KEY = np.iinfo(np.int64).max


class Block:
    """Some texts of the corpus in the order of their keys."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.keys = np.frombuffer(row["keys"], np.int64)
        offsets = np.frombuffer(row["offsets"], np.int64)
        data = pa.decompress(row["texts"], int(offsets[-1]), "zstd") if offsets[-1] else b""
        self.chunk = Chunk(np.frombuffer(data, np.uint8), offsets)

    def key_column(self) -> pa.Array:
        return pa.array(self.keys, pa.int64(), mask=self.keys == NO_KEY)


def pack(docs: DataFrame, workspace: Workspace, key: str, text: str, name: str = "blocks") -> DataFrame:
    """Write the texts (null: empty) with their whole-number keys as blocks."""

    def run(batches):
        part, n = TaskContext.get().partitionId(), 0
        for rows, _ in chunks(batches, "text", BLOCK_BYTES):
            rows = rows.take(pc.sort_indices(rows, [("key", "ascending")]))
            _, chunk = next(chunks(iter([rows]), "text", 1 << 62))
            packed = pa.compress(chunk.data.tobytes(), "zstd", asbytes=True)
            keys = rows.column(0).fill_null(int(NO_KEY)).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pylist([{"block": part << 32 | n, "keys": keys.tobytes(), "offsets": chunk.offsets.tobytes(), "texts": packed}], schema=pa.schema([("block", pa.int64()), ("keys", pa.binary()), ("offsets", pa.binary()), ("texts", pa.binary())]))
            n += 1

    plain = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return workspace.write(plain.mapInArrow(run, "block long, keys binary, offsets binary, texts binary"), name)


def bucket_count(blocks: DataFrame) -> int:
    """Buckets for an exchange: a few for each shuffle partition, so that these come out even."""
    return 4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(number: int, buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket with its part of each column, packed, in the given order."""
    order = np.argsort(buckets, kind="stable")
    ordered = buckets[order]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    ends = np.append(firsts[1:], len(ordered))
    made = [pa.array(ordered[firsts].astype(np.int32), pa.int32()), pa.array(np.full(len(firsts), number), pa.int64())]
    for values in columns.values():
        values = values[order]
        made.append(pa.array([values[a:b].tobytes() for a, b in zip(firsts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(made, names=["bucket", "block", *columns])


def each_block(blocks: DataFrame, send: Callable[[Block, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply `send` to every block and the other columns of its row."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                yield from send(Block(row), row)

    return blocks.mapInArrow(run, schema)


def answered(sent: DataFrame, answer: Callable[[list[dict]], Iterator[dict]], columns: str) -> DataFrame:
    """Apply `answer` to the rows of every bucket.

    It gives rows of a block and packed columns; they are gathered by block,
    as lists.
    """
    names = [part.split()[0] for part in columns.split(", ")]
    types = pa.schema([("block", pa.int64()), *((n, pa.binary()) for n in names)])

    def run(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(answer(rows.to_pylist())), schema=types)

    replies = sent.groupBy("bucket").applyInArrow(run, f"block long, {columns}")
    return replies.groupBy("block").agg(*(F.collect_list(n).alias(n) for n in names))


def joined(parts: list[bytes] | None, kind: str) -> np.ndarray:
    """Packed arrays as one."""
    return np.frombuffer(b"".join(parts or []), kind)


def held(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which keys are among those found."""
    if not len(found):
        return np.zeros(len(keys), bool)
    found = np.sort(found)
    return found[np.minimum(np.searchsorted(found, keys), len(found) - 1)] == keys
