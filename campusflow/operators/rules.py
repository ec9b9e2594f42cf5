"""Generic data-quality rules. Each returns the violating rows; none removes
data or fails a run."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expect_not_null(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose `column` is NULL."""
    return df.where(F.col(column).isNull()).select(*keep)


def expect_unique(df: DataFrame, column: str) -> DataFrame:
    """(value, n_rows) for non-NULL values held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def expect_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """(value, n_rows) for non-NULL values outside `values`."""
    vals = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*vals))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def expect_relationship(
    child: DataFrame, column: str, parent: DataFrame, field: str, keep: Sequence[str]
) -> DataFrame:
    """Child rows whose non-NULL `column` matches no parent `field`."""
    p = parent.select(F.col(field).alias("_parent_key"))
    c = child.where(F.col(column).isNotNull())
    return c.join(p, F.col(column) == F.col("_parent_key"), "left_anti").select(*keep)


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str, keep: Sequence[str]) -> DataFrame:
    """Child rows whose `column` matches no parent `field`; a NULL key is an
    orphan. Parents join as they are: without an aggregate below the join,
    Spark can split a child key that many rows share."""
    p = parent.select(F.col(field).alias("_parent_key"))
    return child.join(p, F.col(column) == F.col("_parent_key"), "left_anti").select(*keep)


def duplicate_keys(df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """(within..., keys..., n_rows) for key values held by more than one row of
    the same `within` group; NULL is a value of its own."""
    return (
        df.groupBy(*within, *keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def violations(df: DataFrame, predicate: Column, keep: Sequence[str]) -> DataFrame:
    """Rows for which `predicate` is true."""
    return df.where(F.coalesce(predicate, F.lit(False))).select(*keep)
