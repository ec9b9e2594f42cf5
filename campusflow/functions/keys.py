"""Surrogate keys, change hashes and date keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between the parts of a hashed key.
KEY_SEPARATOR = "||"
# Text form of timestamps inside version keys.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def timestamp_text(col: Column | str) -> Column:
    return F.date_format(_c(col), KEY_TIMESTAMP_FORMAT)


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by '||'; NULL if any part is NULL.

    concat_ws would silently skip NULL parts, so NULL is propagated explicitly.
    """
    parts = [_c(c).cast("string") for c in cols]
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    return F.when(~any_null, F.md5(F.concat_ws(KEY_SEPARATOR, *parts)))


def hash_diff(*cols: Column | str) -> Column:
    """MD5 of the tracked attributes joined by '||', NULL read as empty text."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def date_key(col: Column | str) -> Column:
    """Date as a yyyymmdd integer; NULL stays NULL."""
    return F.date_format(_c(col), "yyyyMMdd").cast("int")


def timestamp_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp without zone as a literal. Built from text, so
    the value does not depend on the Python process's or the session's zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def literal(value) -> Column:
    """A literal, with datetimes as zone-free timestamps."""
    if isinstance(value, dt.datetime):
        return timestamp_literal(value)
    return F.lit(value)
