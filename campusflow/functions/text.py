"""Text cleaning shared by loading, staging and the quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field texts that stand for a missing value in the feeds (case matters).
NULL_TOKENS = ("", "NULL", "null")

# Characters stripped from both ends of every field: space and tab.
TRIM_CHARS = " \t"


def trimmed(col: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(TRIM_CHARS))


def clean_text(col: Column | str) -> Column:
    """Trimmed text, or NULL when the trimmed text is a missing-value token."""
    t = trimmed(col)
    return F.when(~t.isin(*NULL_TOKENS), t)


def normalize_text(col: Column | str, upper: bool = False) -> Column:
    """clean_text, optionally upper-cased (codes such as status or state)."""
    t = clean_text(col)
    return F.upper(t) if upper else t


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# SQL text of the trim characters and the missing-value tokens.
TRIM_SQL = "' \\t'"
TOKENS_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip spaces and tabs from `columns` of `df`, other columns unchanged.

    Stripping a set of characters is slow in Spark, and few fields hold a tab: the
    others only lose their spaces, which is fast.
    """
    cols = set(columns)
    return df.selectExpr(*[f"{_trimmed_sql(quoted(c))} AS {quoted(c)}" if c in cols else quoted(c) for c in df.columns])


def _trimmed_sql(c: str) -> str:
    return f"CASE WHEN contains({c}, '\\t') THEN btrim({c}, {TRIM_SQL}) ELSE trim({c}) END"


def present_sql(c: str) -> str:
    """SQL text of a trimmed field, or NULL where it is a missing-value token."""
    return f"CASE WHEN {c} NOT IN ({TOKENS_SQL}) THEN {c} END"
