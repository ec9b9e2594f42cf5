"""Staging: typed projections of the raw feed tables.

Text is trimmed ('' / NULL / null become NULL), code columns upper-cased,
numbers, dates and times parsed leniently from the raw text, and over-wide
rows skipped. Repeated rows are kept; lineage passes through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.parse import date_sql, decimal_sql, int_sql, timestamp_sql
from campusflow.functions.text import present_sql, quoted, trim_columns
from campusflow.plans.feeds import (
    COLLEGES,
    COMPANIES,
    DATE,
    DECIMAL,
    INT,
    LINEAGE_COLUMNS,
    OFFERS,
    STUDENTS,
    TIMESTAMP,
    Feed,
    Field,
)
from campusflow.plans.raw import fits_widths


def _typed(f: Field) -> str:
    """SQL text of a staged field over its trimmed text (no missing-value token is a number, date or time)."""
    c = quoted(f.name)
    if f.kind == INT:
        e = int_sql(c)
    elif f.kind == DECIMAL:
        e = decimal_sql(c, f.precision, f.scale)
    elif f.kind == DATE:
        e = date_sql(c)
    elif f.kind == TIMESTAMP:
        e = timestamp_sql(c)
    else:
        e = f"upper({present_sql(c)})" if f.upper else present_sql(c)
    return f"{e} AS {c}"


def stage(raw: DataFrame, feed: Feed, keep_wide: bool = False) -> DataFrame:
    """Typed rows of a raw feed table (text fields as landed). `keep_wide` keeps
    over-wide rows too and tells them by the column `fits`."""
    rows = raw.select(*feed.columns, *LINEAGE_COLUMNS, fits_widths(feed, trimmed=False).alias("fits"))
    trimmed = trim_columns(rows if keep_wide else rows.where("fits").drop("fits"), feed.columns)
    return trimmed.selectExpr(
        *[_typed(f) for f in feed.fields],
        "CAST(load_ts AS timestamp_ntz) AS load_ts",
        "file_name",
        "CAST(row_number AS bigint) AS row_number",
        "batch_id",
        *(["fits"] if keep_wide else []),
    )


def stage_students(raw: DataFrame) -> DataFrame:
    return stage(raw, STUDENTS)


def stage_colleges(raw: DataFrame) -> DataFrame:
    return stage(raw, COLLEGES)


def stage_companies(raw: DataFrame) -> DataFrame:
    return stage(raw, COMPANIES)


def stage_offers(raw: DataFrame) -> DataFrame:
    return stage(raw, OFFERS)


STAGERS = {
    "students": stage_students,
    "colleges": stage_colleges,
    "companies": stage_companies,
    "offers": stage_offers,
}

__all__ = ["LINEAGE_COLUMNS", "STAGERS", "stage", "stage_colleges", "stage_companies", "stage_offers", "stage_students"]
