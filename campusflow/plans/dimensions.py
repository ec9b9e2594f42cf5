"""Dimensions: Type 2 student and company versions, Type 1 college, calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.calendar import calendar_parts
from campusflow.functions.keys import KEY_TIMESTAMP_FORMAT, date_key, surrogate_key
from campusflow.plans.feeds import COMPANIES, STUDENTS

# End of an open version's validity.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)

# The calendar: 3,653 days from 2020-01-01, through 2029-12-31.
CALENDAR_START = "2020-01-01"
CALENDAR_DAYS = 3653

DIM_STUDENT_COLUMNS = [
    "sk_student", "student_id", "first_name", "last_name", "gender", "college_id", "program",
    "branch", "grad_year", "cgpa", "cgpa_band", "segment", "city", "state", "country",
    "hash_diff", "eff_start_ts", "eff_end_ts", "is_current",
]
DIM_COMPANY_COLUMNS = [
    "sk_company", "company_id", "company_name", "industry", "hq_country", "size_band",
    "hiring_city", "hiring_state", "status", "partner_since", "hash_diff", "eff_start_ts",
    "eff_end_ts", "is_current",
]
DIM_COLLEGE_COLUMNS = [
    "sk_college", "college_id", "college_name", "city", "state", "country", "ownership", "tier",
    "category", "established_date", "status",
]


def _versioned(history: DataFrame, key: str, sk: str, tracked, columns, extra=()) -> DataFrame:
    """Version key (MD5 of key || '||' || valid_from with milliseconds), change
    hash of the tracked attributes (NULL as ''), validity interval with an
    open end of 9999-12-31, and the current flag."""
    derived = {
        sk: f"CASE WHEN `{key}` IS NOT NULL AND valid_from IS NOT NULL THEN "
        f"md5(concat_ws('||', CAST(`{key}` AS string), date_format(valid_from, '{KEY_TIMESTAMP_FORMAT}'))) END",
        "hash_diff": "md5(concat_ws('||', " + ", ".join(f"coalesce(CAST(`{t}` AS string), '')" for t in tracked) + "))",
        "eff_start_ts": "valid_from",
        "eff_end_ts": f"coalesce(valid_to, TIMESTAMP_NTZ '{OPEN_END:%Y-%m-%d %H:%M:%S}')",
        "is_current": "valid_to IS NULL",
    }
    present = set(history.columns)
    exprs = [f"{derived[c]} AS `{c}`" if c in derived else f"`{c}`" for c in columns]
    return history.selectExpr(*exprs, *[f"`{c}`" for c in extra if c in present])


def dim_student(history: DataFrame, extra=()) -> DataFrame:
    """One row per student version. `extra` keeps additional history columns."""
    return _versioned(history, "student_id", "sk_student", STUDENTS.tracked, DIM_STUDENT_COLUMNS, extra)


def dim_company(history: DataFrame, extra=()) -> DataFrame:
    return _versioned(history, "company_id", "sk_company", COMPANIES.tracked, DIM_COMPANY_COLUMNS, extra)


def dim_college(cleaned: DataFrame) -> DataFrame:
    """Type 1 college dimension keyed by the MD5 of the college id."""
    return cleaned.withColumn("sk_college", surrogate_key("college_id")).select(*DIM_COLLEGE_COLUMNS)


def dim_date(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per calendar day with its yyyymmdd key and calendar parts."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("date_value"))
    parts = calendar_parts("date_value")
    return base.select(
        date_key("date_value").alias("sk_date"),
        "date_value",
        *[v.alias(k) for k, v in parts.items()],
    )
