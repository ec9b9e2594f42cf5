"""Point-in-time lookup of Type 2 version keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_lists(dim: DataFrame, key: str, sk: str) -> DataFrame:
    """One row per `key` with all of its versions: their key, the days from
    which and before which they hold (no end for the current one), and, where
    the dimension has them, the batches that opened and closed them.

    A key has at most one version per batch, so lists stay short. Write the
    result before joining facts with it: Spark splits the rows of a frequent
    key only where no aggregate lies directly under the join.
    """
    fields = [
        F.col(sk).alias("sk"),
        F.to_date("eff_start_ts").alias("first_day"),
        F.when(~F.col("is_current"), F.to_date("eff_end_ts")).alias("end_day"),
        *[F.col(c) for c in ("opened_in", "closed_in") if c in dim.columns],
    ]
    return dim.groupBy(key).agg(F.collect_list(F.struct(*fields)).alias("versions"))


def versions_after(lists: DataFrame, batch: Column | str) -> DataFrame:
    """The lists as they stood after `batch`, a batch or a column of them: versions
    opened by then, reopened where they closed later."""
    known = F.filter("versions", lambda v: v["opened_in"] <= F.lit(batch))
    return lists.withColumn(
        "versions",
        F.transform(known, lambda v: v.withField("end_day", F.when(v["closed_in"] <= F.lit(batch), v["end_day"]))),
    )


def resolve_version_key(facts: DataFrame, lists: DataFrame, key: str, at: str, out: str, after: str | None = None) -> DataFrame:
    """Add the key of the version valid at `at` (first day <= at < end day);
    where none is (or `at` is NULL), the current version's key. With `after`, a
    column of batches, the versions are those known after the row's batch.

    One equi-join with the version lists; the version is picked inside the row.
    """
    pick = (
        f"coalesce(get(filter(versions, v -> v.first_day <= `{at}` AND (v.end_day IS NULL OR `{at}` < v.end_day)), 0).sk, "
        "get(filter(versions, v -> v.end_day IS NULL), 0).sk)"
    )
    listed = facts.join(lists.select(F.col(key).alias("_key"), "versions"), F.col(key) == F.col("_key"), "left")
    known = versions_after(listed, F.col(after)) if after else listed
    return known.withColumn(out, F.expr(pick)).drop("_key", "versions")


def lookup_key(facts: DataFrame, dim: DataFrame, key: str, sk: str) -> DataFrame:
    """Left equi-join fetching a Type 1 dimension's surrogate key."""
    return facts.join(dim.select(F.col(key).alias("_lk"), F.col(sk)), F.col(key) == F.col("_lk"), "left").drop("_lk")
