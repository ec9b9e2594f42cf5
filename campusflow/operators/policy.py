"""Role-dependent column masks and row filters, applied when a view or an
extract is published for a role. The role is a plain argument, so the test
folds to a constant in the plan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mask_columns(df: DataFrame, role: str, masks: Mapping[str, str], exempt: Iterable[str]) -> DataFrame:
    """Replace each column in `masks` by its mask text, even when NULL, unless
    `role` is exempt."""
    if role in set(exempt):
        return df
    return df.withColumns({c: F.lit(text) for c, text in masks.items()})


def visible_rows(df: DataFrame, role: str, predicate: Column, exempt: Iterable[str]) -> DataFrame:
    """All rows for an exempt role, else the rows satisfying `predicate`."""
    if role in set(exempt):
        return df
    return df.where(F.coalesce(predicate, F.lit(False)))
