"""The placement fact: one row per cleaned offer line with its date keys and
the student, company and college dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.temporal import lookup_key, resolve_version_key

FACT_COLUMNS = [
    "sk_fact_placement", "sk_offer_date", "sk_join_date", "sk_student", "sk_company", "sk_college",
    "offer_id", "offer_line_id", "offer_date", "expected_join_date", "student_id", "company_id",
    "college_id", "role_title", "offer_level", "ctc_lpa", "monthly_stipend", "job_city",
    "hiring_mode", "offer_status", "is_joined", "updated_at", "is_accepted", "load_ts", "batch_id",
]
FACT_KEY = ("offer_id", "offer_line_id")


def fact_rows(
    offers: DataFrame, student_versions: DataFrame, company_versions: DataFrame, dim_college: DataFrame, after: str | None = None
) -> DataFrame:
    """Fact rows for cleaned offer lines: student and company versions valid
    on the offer date (the current version when none is) from their written
    version lists, college by id. `after` names a column with the batch after
    which the row's versions are looked up; without it, after the last one."""
    f = resolve_version_key(offers, student_versions, "student_id", "offer_date", "sk_student", after)
    f = resolve_version_key(f, company_versions, "company_id", "offer_date", "sk_company", after)
    f = lookup_key(f, dim_college, "college_id", "sk_college")
    derived = {
        "sk_fact_placement": "CASE WHEN offer_id IS NOT NULL AND offer_line_id IS NOT NULL THEN "
        "md5(concat_ws('||', offer_id, CAST(offer_line_id AS string))) END",
        "sk_offer_date": "CAST(date_format(offer_date, 'yyyyMMdd') AS int)",
        "sk_join_date": "CAST(date_format(expected_join_date, 'yyyyMMdd') AS int)",
    }
    return f.selectExpr(*[f"{derived[c]} AS {c}" if c in derived else c for c in FACT_COLUMNS])
