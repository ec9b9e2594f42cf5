"""Packs documents' token ids into training sequences of a fixed length.

Bounded-space online best fit: a fixed number of sequences is open, and each
piece goes where it leaves the least free space. The open sequences are kept by
their free space, and one bit for each space that occurs tells the best fit at
once. If none fits while all places are taken, the fullest closes first.

Only documents longer than a sequence are cut. Pieces are dealt to runs by a
hash, and a run is packed with its longest pieces first, so small ones fill what
is left. Runs are independent and have a fixed size, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from campusflow.workspace import Workspace

LENGTH = 1024
#: Sequences that are open at a time.
OPEN = 1 << 16
#: Pieces that are packed in one order, longest first.
RUN = 1 << 17


class OpenSequences:
    """Sequences of `length` tokens that still take pieces, at most `most` at a time."""

    def __init__(self, length: int = LENGTH, most: int = OPEN):
        self.length, self.most = length, most
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]
        self.spaces = 0  # bit k: an open sequence has k free places
        self.open = self.started = 0

    def _take(self, space: int) -> int:
        """Remove one of the open sequences with this much free space."""
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece of `size` tokens, and where it begins there."""
        if fitting := self.spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            number, space = self.started, self.length
            self.started += 1
        if left := space - size:
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.open += 1
        return number, self.length - space


def cut(encoded: DataFrame, length: int = LENGTH, end_id: int | None = None) -> DataFrame:
    """A row for each piece: `piece` from 0, `start` and `size` in tokens, and `ids`.

    Replaces `token_ids`, the little-endian unsigned 32-bit ids of a document
    (null: none), to which `end_id` is added. A document of more than `length`
    tokens has full pieces, except the first, which takes the rest. One without
    tokens has no piece.
    """
    end = "" if end_id is None else end_id.to_bytes(4, "little").hex()
    own = [c for c in encoded.columns if c not in ("token_ids", "piece", "start", "size", "ids")]
    numbers = f"sequence(0, (length(_ids) div 4 - 1) div {length})"
    # The first piece ends where the others, counted from the end, begin.
    first = f"((length(_ids) div 4 - 1) % {length} + 1)"
    begin, stop = f"greatest({first} + (i - 1) * {length}, 0)", f"({first} + i * {length})"
    piece = f"struct(bigint({begin}) AS start, bigint({stop} - {begin}) AS size, substring(_ids, int({begin} * 4 + 1), int(({stop} - {begin}) * 4)) AS ids)"
    ids = encoded.select(*own, F.expr(f"concat(coalesce(token_ids, X''), X'{end}')").alias("_ids")).where("length(_ids) > 0")
    return ids.select(*own, F.posexplode(F.expr(f"transform({numbers}, i -> {piece})")).alias("piece", "_piece")).select(*own, "piece", "_piece.*")


def pack(pieces: DataFrame, key: str = "doc_id", length: int = LENGTH, most: int = OPEN, run: int = RUN, workspace: Workspace | None = None) -> DataFrame:
    """The pieces with `sequence_id` and `offset`, the place in the sequence.

    `pieces` have a `key`, `piece` and `size` from 1 to `length`; other columns
    stay, and earlier ones named like the results are replaced. Every row is
    placed, also those with repeated or null keys. Sequences are numbered in no
    particular order, and places in them have no gaps.
    """
    ws = workspace or Workspace(pieces.sparkSession)
    written = ws.write(pieces.drop("sequence_id", "offset"), "pieces")
    runs = max(1, -(-written.count() // run))
    order = F.xxhash64(key, "piece")
    dealt = written.withColumn("_run", F.pmod(order, F.lit(runs))).withColumn("_order", order)
    # A task that is run again must number its sequences as before.
    ties = [c for c in ("ids_crc32", "start") if c in written.columns]
    dealt = dealt.repartition(runs, "_run").sortWithinPartitions("_run", F.desc("size"), "_order", key, "piece", *ties).drop("_run", "_order")
    schema = StructType([*written.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(length, most), TaskContext.get().partitionId() << 36
        for batch in batches:
            placed = [sequences.place(size) for size in batch.column(batch.schema.get_field_index("size")).to_pylist()]
            numbers, offsets = pa.array([first + n for n, _ in placed], pa.int64()), pa.array([at for _, at in placed], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers, offsets], names=schema.names)

    return dealt.mapInArrow(place_all, schema)


def sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """`sequence_id`, `token_ids` and `documents` (key, piece, offset, size) of each sequence of packed pieces with their `ids`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "size", F.col(key).alias("key"), "piece", "ids"))).alias("parts")
    joined = F.expr("aggregate(parts, X'', (all, part) -> concat(all, part.ids))").alias("token_ids")
    documents = F.expr("transform(parts, part -> struct(part.key, part.piece, part.offset, part.size))").alias("documents")
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", joined, documents)
