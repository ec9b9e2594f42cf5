"""Connected components of links between rows, by distributed union-find.

Alternating star operations: every node passes its larger neighbours on to the
smallest node it knows, then its smaller ones. Each round halves paths, and it
ends when all nodes hang directly on their component's smallest. Rounds are
written to the shared folder, so lost executors cost at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.workspace import Workspace


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node, and the node, to the smallest of them all."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        both = both.union(links.select("b", "a"))
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    known = both.join(least, "node")
    passed = known.where("other > node" if larger else "other != least").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return passed.union(least.select("node", "least")).where("a != b").distinct()


def connected_components(links: DataFrame, workspace: Workspace, name: str = "components") -> DataFrame:
    """`node` and `component` (its smallest node) of every node in `links` of two columns.

    Links to itself and null ends are ignored; nodes without a link aren't returned.
    """
    first, second = links.columns[:2]
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") != F.col("b"))).distinct()
    links, before, step = workspace.write(links, name, "0"), None, 0
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if after == before or not after[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before, step = after, step + 1
        links = workspace.write(_to_smallest(_to_smallest(links, True), False), name, str(step))
