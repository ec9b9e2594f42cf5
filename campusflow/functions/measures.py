"""Exact report measures.

Pay values are decimals with two places. Means, medians and percentages are
computed on integer cents and rounded half away from zero with integer
arithmetic, so the result is exact however many rows a group holds (rounding
a double or a six-place decimal quotient is wrong for large groups).

Each measure is one SQL expression over column names, so an aggregation of
many measures is built in a few calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_sql(c: str) -> str:
    """A two-place decimal as whole cents (bigint)."""
    return f"CAST({c} * 100 AS bigint)"


def cents_to_decimal_sql(c: str) -> str:
    """Whole cents (integral) to decimal(38,2)."""
    return f"CAST(CAST({c} AS decimal(38,0)) / 100 AS decimal(38,2))"


def div_half_away_sql(num: str, den: str) -> str:
    """round(num / den) half away from zero, for integral num and positive den."""
    n, d = f"CAST({num} AS decimal(38,0))", f"CAST({den} AS decimal(38,0))"
    q = f"((abs({n}) * 2 + {d}) div ({d} * 2))"  # a decimal quotient would be rounded first
    return f"CASE WHEN {n} < 0 THEN -{q} ELSE {q} END"


def ratio_2dp_sql(num: str, den: str, scale: int = 1) -> str:
    """scale * num / den rounded half away from zero to 2 places, decimal(38,2);
    NULL when den is 0 or NULL."""
    d = f"CASE WHEN {den} != 0 THEN {den} END"
    return cents_to_decimal_sql(div_half_away_sql(f"CAST({num} AS decimal(38,0)) * {scale * 100}", d))


def rate_pct_sql(num: str, den: str) -> str:
    """100 * num / den rounded half up to 2 places; NULL on a zero denominator."""
    return ratio_2dp_sql(num, den, scale=100)


def mean_2dp_sql(c: str) -> str:
    """Aggregate: mean of a two-place decimal column rounded half up to
    2 places (NULLs ignored; NULL for no values)."""
    n = f"count({c})"
    return cents_to_decimal_sql(div_half_away_sql(f"sum({cents_sql(c)})", f"CASE WHEN {n} != 0 THEN {n} END"))


def exact_median_2dp_sql(c: str) -> str:
    """Aggregate: exact median (mean of the middle two for an even count)
    rounded half up to 2 places.

    Spark's percentile keeps one counter per distinct value, so memory grows
    with the distinct pay values of a group (bounded by the decimal domain),
    not with its row count. The median of whole cents is an integer or a half,
    both exact in a double.
    """
    m = f"median({cents_sql(c)})"
    q = f"floor(abs({m}) + 0.5)"
    return cents_to_decimal_sql(f"CASE WHEN {m} < 0 THEN -{q} ELSE {q} END")


def _name(col: Column | str) -> str:
    if isinstance(col, str):
        return f"`{col}`"
    raise TypeError("measures take column names")


def cents(col: str) -> Column:
    return F.expr(cents_sql(_name(col)))


def rate_pct(num: str, den: str) -> Column:
    return F.expr(rate_pct_sql(_name(num), _name(den)))


def mean_2dp(col: str) -> Column:
    return F.expr(mean_2dp_sql(_name(col)))


def exact_median_2dp(col: str) -> Column:
    return F.expr(exact_median_2dp_sql(_name(col)))


def round_cents_to_decimal(col: str) -> Column:
    return F.expr(cents_to_decimal_sql(_name(col)))
