"""Shards of nearly equal bytes through a fixed set of virtual slots.

Each record hashes into one of `slots` virtual slots, for good. Only the
slots, never single records, are dealt out to shards, so the whole layout is a
small table of (version, slot, shard): a later version that adds a shard or
evens out the sizes moves a few slots and leaves all others where they are.

The records are read once into a narrow table (key, size, checksum, slot).
Work on records is plain SQL; the driver holds one number per slot, whose
count is a parameter and doesn't grow with the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.workspace import Workspace

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def slotted(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Key, size in bytes, CRC-32 of the text and virtual slot of each record.

    A null text counts as empty. The text's checksum joins the key in the hash,
    so records without a key spread over the slots too.
    """
    held = F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary"))
    rows = docs.select(F.col(key), (F.octet_length(held).cast("long") + RECORD_BYTES).alias("size"), F.crc32(held).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64(key, "text_crc32"), F.lit(slots)))


def deal_slots(sizes: dict[int, int], shards: int, slots: int, before: list[int] | None = None) -> list[int]:
    """The shard of each slot so that the shards' sizes come out nearly equal.

    Without a layout from `before`, the largest slots go first, each to the
    shard that is smallest so far. With one, slots stay where they are unless
    their shard is gone or exceeds the mean; what it has too much moves.
    """
    loads, layout = [0] * shards, [-1] * slots
    mean = sum(sizes.values()) / shards
    order = sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s))
    held = [0] * shards
    for s in reversed(order) if before else ():  # so that few, large slots move
        size, shard = sizes.get(s, 0), before[s]
        fits = loads[shard] + size <= mean if size and shard < shards else shard < shards and held[shard] < -(-slots // shards)
        if fits:
            layout[s] = shard
            loads[shard] += size
            held[shard] += 1
    heap = [(load, held[i], i) for i, load in enumerate(loads)]
    heapq.heapify(heap)
    for s in order:
        if layout[s] < 0:
            load, count, i = heap[0]
            layout[s] = i
            heapq.heapreplace(heap, (load + sizes.get(s, 0), count + 1, i))
    return layout


def slot_map(spark: SparkSession, layout: list[int], version: int) -> DataFrame:
    """A layout as a table of (version, virtual_slot, shard)."""
    shard = F.split(F.lit(",".join(map(str, layout))), ",")
    return spark.range(len(layout)).select(F.lit(version).alias("version"), F.col("id").alias("virtual_slot"), F.get(shard, F.col("id").cast("int")).cast("int").alias("shard"))


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slots: int = SLOTS, before: DataFrame | None = None, workspace: Workspace | None = None
) -> tuple[DataFrame, DataFrame]:
    """Each record's shard and place in it, and the slot map that says so.

    `before` is the slot map to edit; the new one has the next version. Places
    (`slot`) run from 0 without gaps in each shard. An empty table gives no
    records and a map that spreads the slots evenly. Repeated rows are records
    of their own and share a virtual slot.
    """
    ws = workspace or Workspace(docs.sparkSession)
    records = ws.write(slotted(docs, key, text, slots), "records")
    held = {r[0]: (r[1], r[2]) for r in records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    old = sorted(before.select("virtual_slot", "shard", "version").collect()) if before is not None else []
    layout = deal_slots({s: size for s, (size, _) in held.items()}, shards, slots, [r[1] for r in old] or None)
    versioned = ws.write(slot_map(docs.sparkSession, layout, old[0][2] + 1 if old else 1), "slot_map")

    first, filled = [0] * slots, [0] * shards
    for s, shard in enumerate(layout):
        first[s] = filled[shard]
        filled[shard] += held.get(s, (0, 0))[1]
    starts = F.get(F.split(F.lit(",".join(map(str, first))), ","), F.col("virtual_slot").cast("int")).cast("long")
    dealt = F.broadcast(versioned.select("virtual_slot", "shard", starts.alias("first")))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32")) - 1
    placed = records.withColumn("place", place).join(dealt, "virtual_slot")
    return placed.select(key, "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "virtual_slot"), versioned
