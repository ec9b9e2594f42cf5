"""Incremental upsert by high-water marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.keys import literal


def high_water_marks(target: DataFrame, columns: Sequence[str]) -> dict:
    """The target's maximum of each column (a single small aggregate row)."""
    row = target.agg(*[F.max(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def changed_since(changes: DataFrame, marks: dict) -> DataFrame:
    """Rows strictly above the target's maximum in any mark column. When every
    mark is NULL (an empty target) everything passes, as on a first run."""
    if all(v is None for v in marks.values()):
        return changes
    cond = F.lit(False)
    for c, v in marks.items():
        if v is not None:
            cond = cond | F.coalesce(F.col(c) > literal(v), F.lit(False))
    return changes.where(cond)


def merge_upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows matched by key, insert the others, delete none.
    `changes` must be unique and non-NULL on `keys`."""
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*target.columns))
