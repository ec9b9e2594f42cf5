"""Multi-select facet filters over a denormalised view."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facet_filter(df: DataFrame, selections: Mapping[str, Iterable]) -> DataFrame:
    """Rows whose value is selected in every facet with a non-empty
    selection: OR within a facet, AND across facets; NULL never matches."""
    cond = F.lit(True)
    for col, values in selections.items():
        vals = list(values or ())
        if vals:
            cond = cond & F.coalesce(F.col(col).isin(*vals), F.lit(False))
    return df.where(cond)


def facet_values(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """(facet, value): distinct non-NULL values of each facet column, sorted."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value")) for c in facets])).alias("_f")
    ).select("_f.facet", "_f.value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("facet", "value")
