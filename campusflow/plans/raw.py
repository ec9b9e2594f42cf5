"""The raw layer: feed fields bound by position, plus lineage.

A loaded raw row keeps every text field as text and parses the numeric
fields (whole numbers to decimal(38,0), amounts to double). A row whose
trimmed text field is wider than the field's width cannot load and is
skipped; the rest of its file still loads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.keys import timestamp_literal

from campusflow.functions.parse import double_sql, whole_sql
from campusflow.functions.text import TRIM_SQL, present_sql, quoted, trim_columns
from campusflow.plans.feeds import DECIMAL, INT, LINEAGE_COLUMNS, Feed
from campusflow.sources.csv_lines import parse_lines


def fits_widths(feed: Feed, trimmed: bool = True) -> Column:
    """True when no text field, trimmed, is wider than its width (a
    missing-value token is never wider than a field). For untrimmed fields
    the raw length is tested first and the trim is only paid for rows with a
    field that might be too wide.

    Fields of one width are tested together. With a test for each, the code that
    Spark generates for a wide feed is too large for Java to compile, and slow."""
    by_width: dict[int, list[str]] = {}
    for f in feed.fields:
        if not f.numeric:
            by_width.setdefault(f.width, []).append(quoted(f.name))
    terms = []
    for width, names in by_width.items():
        lengths = ", ".join(f"length({c})" for c in names)
        fits = f"coalesce({f'greatest({lengths})' if len(names) > 1 else lengths} <= {width}, true)"
        if not trimmed:
            fits = f"({fits} OR NOT coalesce(exists(array({', '.join(names)}), x -> length(btrim(x, {TRIM_SQL})) > {width}), false))"
        terms.append(fits)
    return F.expr(" AND ".join(terms) or "true")


def _raw_value(feed: Feed, name: str, text=str) -> str:
    """SQL text of a loaded raw field: numbers parsed, text as `text` makes it of the field."""
    f = feed.field(name)
    c = quoted(name)
    if f.kind == INT:
        return f"{whole_sql(c)} AS {c}"
    if f.kind == DECIMAL:
        return f"{double_sql(c)} AS {c}"
    return f"{text(c)} AS {c}"


def load_lines(lines: DataFrame, feed: Feed, load_time: datetime) -> DataFrame:
    """Raw rows of one feed from landed CSV lines (file_name, line_no, line).

    Lineage: load_ts = load_time, file_name, row_number = line_no - 1 and
    batch_id = the second path segment of file_name.
    """
    widths = [None if f.numeric else f.width for f in feed.fields]
    parsed = parse_lines(lines, feed.columns, widths)
    bound = parsed.selectExpr(*[_raw_value(feed, c) for c in feed.columns], "file_name", "row_number")
    return bound.select(
        *feed.columns,
        timestamp_literal(load_time).alias("load_ts"),
        "file_name",
        "row_number",
        F.split_part("file_name", F.lit("/"), F.lit(2)).alias("batch_id"),
    )


def loaded_rows(raw: DataFrame, feed: Feed, source_row: bool = False) -> DataFrame:
    """Rows of a raw feed table as the loader keeps them: over-wide rows
    skipped, text trimmed with missing-value tokens as NULL (case kept), and
    numeric fields parsed. `source_row` adds all fields as they were sent."""
    sent = [F.array(*feed.columns).alias("source_row")] if source_row else []
    kept = raw.select(*feed.columns, *LINEAGE_COLUMNS, *sent).where(fits_widths(feed, trimmed=False))
    rows = trim_columns(kept, feed.columns)
    others = [c for c in kept.columns if c not in feed.columns]
    return rows.selectExpr(*[_raw_value(feed, c, present_sql) for c in feed.columns], *[quoted(c) for c in others])


def text_rows(lines: DataFrame, feed: Feed, load_time: datetime) -> DataFrame:
    """Landed lines as raw feed rows with every field kept as text, the form
    the staging step reads; widths and numbers are checked there."""
    parsed = parse_lines(lines, feed.columns)
    return parsed.select(
        *feed.columns,
        timestamp_literal(load_time).alias("load_ts"),
        "file_name",
        "row_number",
        F.split_part("file_name", F.lit("/"), F.lit(2)).alias("batch_id"),
    )
