"""Groups documents whose sets of word shingles are nearly equal.

An exact set similarity join. A document's shingles are ordered from the rarest
to the most frequent in the corpus. Two sets with a Jaccard similarity of t
must meet within the first (1 - t) share of each, so only these places enter an
index, and only if another document has the shingle at all. Index lists are
skipped by position: a pair goes on only if its sizes, and the places left after
the common shingle, allow enough common ones.

Relations between sets spare most comparisons. Equal sets count once. In each
list, all sets are first compared with one of them, and those that are similar
share its answer: they are in one group and needn't be compared with each
other. Only sets that remain apart are then compared with the rest of the list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.blocks import Block, answered, bucket_count, dealt, each_block, joined, pack
from campusflow.llm.components import connected_components
from campusflow.llm.shared_passages import SHORT, code
from campusflow.llm.words import Chunk, distinct, mix
from campusflow.workspace import Workspace

SHINGLE = 4
PERCENT = 85


def shingle_sets(chunk: Chunk, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle, ordered by text.

    Words are compared without regard to the case of A-Z; a text of fewer words
    than a shingle has them all as one.
    """
    words = chunk.words(lower=True)
    rows, hashes = [], []
    for n in range(1, length + 1):
        at, found = words.windows(n)
        if n < length:
            whole = words.counts[words.row[at]] == n
            at, found = at[whole], mix(found[whole] + np.uint64(n))
        rows.append(words.row[at])
        hashes.append(found)
    row, hash_ = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((hash_, row))
    row, hash_ = row[order], hash_[order]
    fresh = np.concatenate([[True], (row[1:] != row[:-1]) | (hash_[1:] != hash_[:-1])]) if len(row) else np.zeros(0, bool)
    return row[fresh], hash_[fresh]


def _similar(common: str, a: str, b: str, percent: int) -> Column:
    return F.expr(f"100 * {common} >= {percent} * ({a} + {b} - {common})")


def ranked_sets(docs: DataFrame, ws: Workspace, key: str, text: str, length: int, percent: int) -> DataFrame:
    """Each document's number of shingles and, if it can have a partner, its index entries.

    `shared` holds the shingles that other documents have too, from rare to
    frequent; `alone` is the number of those that only this one has, which
    come before; the first `indexed` of `shared` enter the index.
    """
    blocks = pack(docs, ws, key, text)
    buckets = bucket_count(blocks)

    def send(block: Block, _):
        codes = np.sort(code(shingle_sets(block.chunk, length)[1], buckets))
        firsts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, int)
        counts = np.diff(np.append(firsts, len(codes)))
        once, often = codes[firsts[counts == 1]], codes[firsts[counts > 1]]
        yield dealt(block.number, once >> np.uint64(32), once=(once & SHORT).astype(np.uint32)).append_column("often", pa.nulls(len(np.unique(once >> np.uint64(32))), pa.binary()))
        pairs = (often & SHORT) << np.uint64(32) | counts[counts > 1].astype(np.uint64)
        sent = dealt(block.number, often >> np.uint64(32), often=pairs)
        yield pa.RecordBatch.from_arrays([sent.column(0), sent.column(1), pa.nulls(sent.num_rows, pa.binary()), sent.column(2)], names=["bucket", "block", "once", "often"])

    def count(rows):
        codes, counts = [], []
        for row in rows:
            often = joined([row["often"] or b""], "u8")
            codes.append(np.concatenate([joined([row["once"] or b""], "u4"), often >> np.uint64(32)]).astype(np.uint32))
            counts.append(np.concatenate([np.ones(len(codes[-1]) - len(often), np.int64), (often & SHORT).astype(np.int64)]))
        sizes, codes, counts = list(map(len, codes)), np.concatenate(codes), np.concatenate(counts)
        order = np.argsort(codes, kind="stable")
        first = np.concatenate([[True], codes[order][1:] != codes[order][:-1]])
        total = np.empty(len(codes), np.int64)
        total[order] = np.add.reduceat(counts[order], np.flatnonzero(first))[np.cumsum(first) - 1]
        for row, end, size in zip(rows, np.cumsum(sizes), sizes):
            part = slice(end - size, end)
            if (shared := total[part] > 1).any():
                found = codes[part][shared] | np.uint64(row["bucket"]) << np.uint64(32)
                yield {"block": row["block"], "codes": found.tobytes(), "ranks": np.log2(total[part][shared]).astype(np.uint8).tobytes()}

    def rank(block: Block, row):
        rows, hashes = shingle_sets(block.chunk, length)
        codes, ranks = joined(row["codes"], "u8"), joined(row["ranks"], "u1")
        order = np.argsort(codes)
        codes, ranks = codes[order], ranks[order]
        own = np.zeros(len(hashes), np.int64)
        if len(codes):
            wanted = code(hashes, buckets)
            at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            own = np.where(codes[at] == wanted, ranks[at].astype(np.int64) + 1, 0)
        order = np.lexsort((hashes, own, rows))
        hashes, own = hashes[order].view(np.int64), own[order]
        ends = np.searchsorted(rows, np.arange(block.chunk.size + 1))
        size = np.diff(ends)
        alone = np.diff(np.concatenate([[0], np.cumsum(own == 0)])[ends])
        indexed = np.maximum(size - -(-percent * size // 100) + 1 - alone, 0) * (size > 0)
        sums = lambda h: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)])[ends]).view(np.int64)
        prints = sums(hashes.view(np.uint64)), sums(mix(hashes.view(np.uint64)))
        shared = [hashes[a + n : b] if k else None for a, b, n, k in zip(ends, ends[1:], alone, indexed)]
        yield pa.RecordBatch.from_arrays([block.key_column(), *(pa.array(x, pa.int64()) for x in (size, alone, indexed, *prints)), pa.array(shared, pa.list_(pa.int64()))], names=["doc", "size", "alone", "indexed", "print1", "print2", "shared"])

    sent = each_block(blocks, send, "bucket int, block long, once binary, often binary")
    ranks = answered(sent, count, "codes binary, ranks binary")
    schema = "doc long, size long, alone long, indexed long, print1 long, print2 long, shared array<long>"
    return ws.write(each_block(blocks.join(ranks, "block", "left"), rank, schema), "sets")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE, percent: int = PERCENT, workspace: Workspace | None = None) -> DataFrame:
    """Each document's `n_shingles` and `component_id`, the smallest key that links lead to from it.

    Two documents are linked if their common shingles are at least `percent`
    hundredths of all that either has. A null text, or one without words, has
    no shingles and no links; nor has a document with a null key.
    """
    ws = workspace or Workspace(docs.sparkSession)
    sets = ranked_sets(docs, ws, key, text, length, percent)
    prints = ["size", "print1", "print2"]
    usable = sets.where("indexed > 0 AND doc IS NOT NULL")
    kinds = ws.write(usable.groupBy(*prints).agg(F.min("doc").alias("first")), "kinds")
    chosen = ws.write(usable.join(kinds.select(F.col("first").alias("doc")).distinct(), "doc").dropDuplicates(["doc"]), "chosen")
    index = ws.write(
        chosen.select("doc", "size", "alone", F.posexplode(F.slice("shared", F.lit(1), F.col("indexed").cast("int"))).alias("k", "shingle")).select("shingle", "doc", "size", "alone", (F.col("size") - F.col("alone") - F.col("k")).alias("left")),
        "index",
    )
    # Of a group of copies, the one with the fewest shingles of its own is closest to the others.
    heads = index.groupBy("shingle").agg(F.min(F.struct((F.col("alone") / F.col("size")).alias("order"), "doc", "size", "left")).alias("head"), F.count("*").alias("n")).where("n > 1")
    heads = ws.write(heads.select("shingle", F.col("head.doc").alias("other"), F.col("head.size").alias("other_size"), F.col("head.left").alias("other_left")), "heads")
    enough = F.expr(f"100 * least(left, other_left, size, other_size) >= {percent} * (size + other_size - least(left, other_left, size, other_size))")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Of the pairs of `doc` and `other`, those that are similar."""
        one = chosen.select("doc", "size", "shared")
        two = chosen.select(F.col("doc").alias("other"), F.col("size").alias("other_size"), F.col("shared").alias("other_shared"))
        both = pairs.join(one, "doc").join(two, "other").withColumn("common", F.size(F.array_intersect("shared", "other_shared")))
        return ws.write(both.where(_similar("common", "size", "other_size", percent)).select("doc", "other"), name)

    to_heads = index.join(heads, "shingle").where((F.col("doc") != F.col("other")) & enough).select("doc", "other").distinct()
    links = verified(to_heads, "head_links")
    groups = connected_components(links, ws, "head_groups")

    grouped = index.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    head_group = heads.join(groups.withColumnRenamed("node", "other"), "other", "left").select("shingle", F.coalesce("component", "other").alias("head_component"))
    placed = ws.write(grouped.join(head_group, "shingle"), "placed")
    apart = placed.where("component != head_component")
    others = placed.select("shingle", F.col("doc").alias("other"), F.col("size").alias("other_size"), F.col("left").alias("other_left"), F.col("component").alias("other_component"), (F.col("component") != F.col("head_component")).alias("other_apart"))
    rest = apart.join(others, "shingle").where(enough & F.expr("component != other_component AND (NOT other_apart OR doc < other)"))
    tested = to_heads.select("doc", "other").union(to_heads.select("other", "doc"))
    more = verified(rest.select("doc", "other").distinct().join(tested, ["doc", "other"], "left_anti"), "more_links")

    found = connected_components(links.union(more), ws, "groups").withColumnRenamed("node", "first")
    classes = kinds.join(found, "first", "left").select(*prints, F.coalesce("component", "first").alias("component"))
    # A set's smallest key stands for it, so the smallest of a component is that of all its documents.
    return sets.join(classes, prints, "left").select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
