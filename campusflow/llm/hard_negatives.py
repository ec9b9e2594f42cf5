"""Mines hard negatives: rows of another label that score nearly as high as a positive.

An exact threshold join of anchors with all rows, by inner product of whole-number
vectors. The anchors' index holds, dimension by dimension, only the leading
components: the rest is left out as soon as its norm can't lift any row to the
anchor's threshold. Partial scores are added up over the indexed dimensions, pairs
that even the norms of the remaining components leave below the threshold are
dropped, and only the others are scored in full. Thresholds start high and are
lowered until an anchor's windows are full or nothing is left.

Rows and anchors meet in packed blocks, each pair of blocks on its own, so memory
stays the same at every size. A pair of blocks gives each anchor's best rows
only, and Spark keeps the best of these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.workspace import Workspace

#: Rows, and anchors, of a block.
ROWS, ANCHORS = 8192, 1024
#: First thresholds, as a share of the highest possible score, and what they are multiplied by.
START, STEP = 0.4, 0.75
#: Indexed dimensions come in multiples of this many.
GROUP = 8


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class AnchorIndex:
    """Anchors' vectors by dimension, those with the most weight first, and the norms of what remains."""

    def __init__(self, anchors: np.ndarray, rows: np.ndarray):
        width = max(anchors.shape[1], rows.shape[1])
        anchors, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, rows))
        order = np.argsort(-(anchors.astype(float) ** 2).sum(0), kind="stable")
        anchors, rows = anchors[:, order], rows[:, order]
        self.anchor_rest, self.row_rest = (np.sqrt(np.cumsum(np.pad(m.astype(float) ** 2, ((0, 0), (0, 1)))[:, ::-1], 1)[:, ::-1]) for m in (anchors, rows))
        self.longest = self.row_rest[:, 0].max(initial=0)
        self.highest = self.anchor_rest[:, 0] * self.longest
        # Sums of products below these limits are exact.
        top = self.highest.max(initial=0)
        kind = np.float32 if top < 2**24 else np.float64 if top < 2**53 else np.int64
        self.anchors, self.rows = anchors.astype(kind), rows.astype(kind)

    def reach(self, which: np.ndarray, floors: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in `which`, row and score of all allowed pairs that reach their anchor's floor."""
        width = self.rows.shape[1]
        needed = (self.anchor_rest[which, :width] * self.longest * 1.00001 >= floors[:, None]).sum(1)
        indexed = np.minimum(-(-needed // GROUP) * GROUP, width)
        found = []
        for k in np.unique(indexed):
            part = np.flatnonzero(indexed == k)
            anchors = self.anchors[which[part]]
            scores = self.rows[:, :k] @ anchors[:, :k].T
            rest = np.outer(self.row_rest[:, k] * 1.00001, self.anchor_rest[which[part], k]).astype(np.float32)
            row, at = np.nonzero((scores + rest > floors[part] - 1) & allowed[:, part])
            if 4 * len(row) < scores.size:
                score = scores[row, at] + np.concatenate([np.einsum("ij,ij->i", self.rows[row[i : i + ROWS], k:], anchors[at[i : i + ROWS], k:]) for i in range(0, max(len(row), 1), ROWS)])
            else:
                score = (scores + self.rows[:, k:] @ anchors[:, k:].T)[row, at]
            high = score >= floors[part][at]
            found.append((part[at[high]], row[high], score[high].astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def ranked(anchor: np.ndarray, score: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Order by anchor, then from the highest score down, then by key."""
    return np.lexsort((keys, -score, anchor))


def nearest(anchors: pa.Table, rows: pa.Table, wanted: int) -> dict[str, np.ndarray]:
    """The best `wanted` rows of a block with each anchor's label, other than the anchor."""
    index = AnchorIndex(matrix(anchors["vector"]), matrix(rows["vector"]))
    ids, labels, keys = anchors["key"].to_numpy(), anchors["label"].to_numpy(), rows["key"].to_numpy()
    allowed = (rows["label"].to_numpy()[:, None] == labels) & (keys[:, None] != ids)
    left, floors, found = np.flatnonzero(allowed.any(0)), START * index.highest, []
    while len(left):
        at, row, score = index.reach(left, floors[left], allowed[:, left])
        order = ranked(at, score, keys[row])
        at, row, score = at[order], row[order], score[order]
        full = (np.bincount(at, minlength=len(left)) >= wanted) | (floors[left] < -index.highest[left])
        best = full[at] & (np.arange(len(at)) - np.searchsorted(at, at) < wanted)
        found.append((ids[left[at[best]]], keys[row[best]], score[best]))
        left = left[~full]
        floors = np.where(floors > 0.05 * index.highest, floors * STEP, -1.1 * index.highest - 1)
    return dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))) if found else {}


def in_windows(anchors: pa.Table, rows: pa.Table, wanted: int, low: int, high: int) -> dict[str, np.ndarray]:
    """The best `wanted` rows of a block with other labels than the anchor in the window below each of its positives."""
    index = AnchorIndex(matrix(anchors["vector"]), matrix(rows["vector"]))
    ids, keys = anchors["key"].to_numpy(), rows["key"].to_numpy()
    allowed = rows["label"].to_numpy()[:, None] != anchors["label"].to_numpy()
    sizes = np.diff(anchors["positive_ids"].combine_chunks().offsets.to_numpy())
    owner = np.repeat(np.arange(len(ids)), sizes)
    positive, reached = (anchors[n].combine_chunks().flatten().to_numpy() for n in ("positive_ids", "positive_scores"))
    bottom, top = -(-low * reached // 100), high * reached // 100
    open_, found = bottom <= top, []

    def lowest(values: np.ndarray) -> np.ndarray:
        """Each anchor's smallest value over its open windows."""
        out = np.full(len(ids), np.inf)
        np.minimum.at(out, owner[open_], values[open_])
        return np.where(np.isfinite(out), out, 0)

    floors = lowest(top - (1 - STEP) * np.abs(top) / 2)
    while open_.any():
        left = np.unique(owner[open_])
        at, row, score = index.reach(left, floors[left], allowed[:, left])
        order = ranked(at, score, keys[row])
        at, row, score = left[at[order]], row[order], score[order]
        # Scores and tops by their places in one descending order, so that anchor and score make one sorted number.
        values = np.unique(np.concatenate([score, top]))
        place = lambda a, s: a * (len(values) + 1) + len(values) - np.searchsorted(values, s)
        begins = np.searchsorted(place(at, score), place(owner, top))
        taken = begins[:, None] + np.arange(wanted)
        inside = taken < len(at)
        taken = np.minimum(taken, max(len(at) - 1, 0))
        if len(at):
            inside &= (at[taken] == owner[:, None]) & (score[taken] >= bottom[:, None])
        done = open_ & (inside.all(1) | (floors[owner] <= bottom))
        window, k = np.nonzero(inside & done[:, None])
        hit = taken[window, k]
        found.append((ids[owner[window]], positive[window], reached[window], keys[row[hit]], score[hit]))
        open_ &= ~done
        floors = np.maximum(floors - (1 - STEP) * np.abs(floors) - 1, lowest(bottom))
    return dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), map(np.concatenate, zip(*found)))) if found else {}


def blocks(table: DataFrame, size: int, name: str) -> DataFrame:
    """The table's rows packed into Arrow streams of at most `size` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.slice(at, size))
                yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], names=[name])

    return table.mapInArrow(run, f"{name} binary")


def each_pair(rows: DataFrame, anchors: DataFrame, compare: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]], columns: list[str]) -> DataFrame:
    """`compare` applied to every block of anchors with every block of rows."""
    schema = pa.schema([(c, pa.int64()) for c in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_block, anchor_block in zip(*(batch.column(i) for i in range(2))):
                made = compare(*(pa.ipc.open_stream(b.as_buffer()).read_all() for b in (anchor_block, row_block)))
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(made[c], pa.int64()) for c in columns], schema=schema)

    return rows.crossJoin(anchors).mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _first(found: DataFrame, of: list[str], score: str, key: str, wanted: int) -> DataFrame:
    """The `wanted` best rows of each group with their `rank` from 1."""
    order = Window.partitionBy(*of).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    workspace: Workspace | None = None,
) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    An anchor's positives are the `positives` other rows of its label with the
    highest scores. For each, the first `negatives` rows of other labels follow
    whose score lies between `low` and `high` hundredths of the positive's. Ties go
    to the smaller key.

    Keys, labels and the vectors' components are whole numbers; missing components
    at a vector's end count as zero. Rows without a key, label or vector, or with a
    null component, take no part. Of rows with the same key, one counts: the smallest
    by label, then vector. `is_anchor` should depend on the key alone.
    """
    ws = workspace or Workspace(vectors.sparkSession)
    usable = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("vector"), is_anchor.alias("anchor"))
    usable = usable.where(F.col("key").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))

    def one_each(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row")).select("key", "row.*")

    rows = ws.write(blocks(one_each(usable), ROWS, "row_block"), "row_blocks")
    anchors = ws.write(one_each(usable.where("anchor")), "anchors")

    def best(pair_anchors: pa.Table, pair_rows: pa.Table) -> dict[str, np.ndarray]:
        return nearest(pair_anchors, pair_rows, positives)

    near = each_pair(rows, ws.write(blocks(anchors, ANCHORS, "anchor_block"), "anchor_blocks"), best, ["anchor_id", "positive_id", "positive_score"])
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    with_positives = anchors.join(lists, F.col("key") == F.col("anchor_id")).select("key", "label", "vector", F.col("found.positive_id").alias("positive_ids"), F.col("found.positive_score").alias("positive_scores"))

    def below(pair_anchors: pa.Table, pair_rows: pa.Table) -> dict[str, np.ndarray]:
        return in_windows(pair_anchors, pair_rows, negatives, low, high)

    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    hard = each_pair(rows, ws.write(blocks(with_positives, ANCHORS, "anchor_block"), "anchor_positives"), below, columns)
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
