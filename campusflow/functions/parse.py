"""Lenient parsing of feed text: bad input becomes NULL, never an error.

Every parser first checks the text's shape with a regular expression and
only then casts, because Spark's casts accept more than the feeds allow
(a bare year as a date, '12d' as a double, 'NaN' and 'Infinity').
Inputs are expected to be cleaned with clean_text first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent decimal number: 12, -3.5, .5, 5., 1e2, 2.5E-3.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Calendar date in ISO form.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Date and time to the second, with a space or T between them.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _numeric(col: Column | str) -> Column:
    return _c(col).rlike(NUMBER_PATTERN)


def lenient_whole(col: Column | str) -> Column:
    """Number rounded half away from zero to decimal(38,0); NULL when not a number."""
    c = _c(col)
    return F.when(_numeric(c), c.try_cast("decimal(38,0)"))


def lenient_int(col: Column | str) -> Column:
    """Number rounded half away from zero to int (2025.6 -> 2026); NULL on overflow."""
    return lenient_whole(col).try_cast("int")


def lenient_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Number rounded half up to the scale; NULL when it does not fit."""
    c = _c(col)
    return F.when(_numeric(c), c.try_cast(f"decimal({precision},{scale})"))


def lenient_double(col: Column | str) -> Column:
    """Finite double; NaN, infinity, overflow and other text give NULL (the
    number pattern admits no NaN or infinity text, so only overflow is left)."""
    c = _c(col)
    d = F.when(_numeric(c), c).try_cast("double")
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def lenient_date(col: Column | str) -> Column:
    """A valid yyyy-MM-dd date, else NULL (2025-02-30 and 25-08-2025 are NULL)."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def lenient_timestamp(col: Column | str) -> Column:
    """A valid 'yyyy-MM-dd HH:mm:ss' (space or T) timestamp without zone, else NULL."""
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


# The same rules as SQL text over a column name, for building whole
# projections in one call.
def whole_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE '{NUMBER_PATTERN}' THEN try_cast({c} AS decimal(38,0)) END"


def int_sql(c: str) -> str:
    return f"try_cast({whole_sql(c)} AS int)"


def decimal_sql(c: str, precision: int, scale: int) -> str:
    return f"CASE WHEN {c} RLIKE '{NUMBER_PATTERN}' THEN try_cast({c} AS decimal({precision},{scale})) END"


def double_sql(c: str) -> str:
    d = f"try_cast(CASE WHEN {c} RLIKE '{NUMBER_PATTERN}' THEN {c} END AS double)"
    return f"CASE WHEN abs({d}) < double('infinity') THEN {d} END"


def date_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE '{DATE_PATTERN}' THEN try_cast({c} AS date) END"


def timestamp_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE '{TIMESTAMP_PATTERN}' THEN try_cast({c} AS timestamp_ntz) END"
