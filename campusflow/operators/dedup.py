"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# A task sorts this many rows of a wide feed in about 200 MB.
ROWS_PER_TASK = 500_000


def sorting_tasks(spark: SparkSession, rows: int) -> int | None:
    """Among how many tasks to deal this many rows, so that what one task sorts
    doesn't grow with the table. None: Spark's usual number is enough."""
    tasks = -(-rows // ROWS_PER_TASK)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def latest_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], deal_by: Sequence[str] | None = None, tasks: int | None = None
) -> DataFrame:
    """Keep one row per key: the greatest by `by` in priority order, where
    NULL loses to any value. Rows equal in all of `by` are interchangeable.

    Rows are dealt by key first. Otherwise Spark sorts all rows of an input
    split to limit its groups before the shuffle, which takes memory by the size
    of the split and hardly ever drops a row. `deal_by` names fewer of the keys
    if a later step needs the rows of these together: they then move only once.
    `tasks` is the number of tasks to deal to, if Spark's usual one is too small.
    """
    order = [F.col(c).desc_nulls_last() for c in by]
    w = Window.partitionBy(*keys).orderBy(*order)
    dealt = df.repartition(*([tasks] if tasks else []), *(deal_by or keys))
    return dealt.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_by_batch(df: DataFrame, keys: Sequence[str], by: Sequence[str], since: str, until: str, tasks: int | None = None) -> DataFrame:
    """Every row that is its key's latest after some batch, ranking all once.

    Rows count from batch `since` on. A row is the latest from then until the
    batch in the new column `until`, where a greater one replaces it (NULL: never).
    """
    order = "struct(" + ", ".join(f"`{c}`" for c in by) + ")"
    history = "PARTITION BY " + ", ".join(f"`{c}`" for c in keys) + f" ORDER BY `{since}`"
    best = f"max({order}) OVER ({history} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ranked = latest_per_key(df, [*keys, since], by, deal_by=keys, tasks=tasks).withColumn("_best", F.expr(best))
    return ranked.where(f"_best IS NULL OR {order} > _best").drop("_best").withColumn(until, F.expr(f"lead(`{since}`) OVER ({history})"))
