"""Semantic views over the star: the denormalised offer explorer and three
aggregate views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.measures import exact_median_2dp, mean_2dp, rate_pct

EXPLORER_COLUMNS = [
    "offer_id", "offer_line_id", "offer_date", "expected_join_date", "offer_year", "offer_quarter",
    "offer_month", "offer_month_name", "student_id", "student_gender", "program", "branch",
    "grad_year", "cgpa", "cgpa_band", "student_city", "student_state", "student_segment",
    "college_id", "college_name", "college_tier", "college_category", "college_ownership",
    "college_city", "college_state", "company_id", "company_name", "industry", "size_band",
    "company_hiring_city", "role_title", "offer_level", "ctc_lpa", "monthly_stipend", "job_city",
    "hiring_mode", "offer_status", "is_joined", "is_accepted",
]


def _student_attrs(dim_student: DataFrame) -> DataFrame:
    return dim_student.select(
        "sk_student",
        F.col("gender").alias("student_gender"),
        "program", "branch", "grad_year", "cgpa", "cgpa_band",
        F.col("city").alias("student_city"),
        F.col("state").alias("student_state"),
        F.col("segment").alias("student_segment"),
    )


def _college_attrs(dim_college: DataFrame) -> DataFrame:
    return dim_college.select(
        "sk_college",
        "college_name",
        F.col("tier").alias("college_tier"),
        F.col("category").alias("college_category"),
        F.col("ownership").alias("college_ownership"),
        F.col("city").alias("college_city"),
        F.col("state").alias("college_state"),
    )


def _company_attrs(dim_company: DataFrame) -> DataFrame:
    return dim_company.select(
        "sk_company", "company_name", "industry", "size_band",
        F.col("hiring_city").alias("company_hiring_city"),
        F.col("hiring_state").alias("company_hiring_state"),
    )


def offer_explorer(
    fact: DataFrame, dim_student: DataFrame, dim_company: DataFrame, dim_college: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Each fact row with its student and company versions, college and
    offer-date calendar row (inner joins: rows without a calendar day drop).
    The calendar is a fixed 3,653-row table and is broadcast."""
    cal = dim_date.select(
        F.col("sk_date"),
        F.col("year").alias("offer_year"),
        F.col("quarter").alias("offer_quarter"),
        F.col("month").alias("offer_month"),
        F.col("month_name").alias("offer_month_name"),
    )
    out = (
        fact.join(_student_attrs(dim_student), "sk_student")
        .join(_company_attrs(dim_company).drop("company_hiring_state"), "sk_company")
        .join(_college_attrs(dim_college), "sk_college")
        .join(F.broadcast(cal), F.col("sk_offer_date") == F.col("sk_date"))
    )
    return out.select(*EXPLORER_COLUMNS)


def _counts(total_alias: str = "total_offers") -> list:
    return [
        F.count(F.lit(1)).alias(total_alias),
        F.count_if(F.col("is_accepted") == 1).alias("accepted_offers"),
        F.count_if(F.col("is_joined") == 1).alias("joined_offers"),
    ]


def executive_summary(fact: DataFrame) -> DataFrame:
    """One row of recruitment KPIs over every fact row (also when there are none)."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_offers"),
        F.count_distinct("student_id").alias("total_candidates"),
        F.coalesce(F.sum("is_accepted"), F.lit(0)).cast("bigint").alias("accepted_offers"),
        F.coalesce(F.sum("is_joined"), F.lit(0)).cast("bigint").alias("joined_offers"),
        mean_2dp("ctc_lpa").alias("avg_ctc"),
        exact_median_2dp("ctc_lpa").alias("median_ctc"),
        F.min("ctc_lpa").alias("min_ctc"),
        F.max("ctc_lpa").alias("max_ctc"),
        mean_2dp("monthly_stipend").alias("avg_monthly_stipend"),
        F.count_distinct("company_id").alias("total_companies"),
        F.count_distinct("college_id").alias("total_colleges"),
    )
    return agg.select(
        "total_offers",
        "total_candidates",
        "accepted_offers",
        "joined_offers",
        rate_pct("accepted_offers", "total_offers").alias("acceptance_rate_pct"),
        rate_pct("joined_offers", "total_candidates").alias("placement_rate_pct"),
        rate_pct("joined_offers", "accepted_offers").alias("join_conversion_rate_pct"),
        "avg_ctc",
        "median_ctc",
        "min_ctc",
        "max_ctc",
        "avg_monthly_stipend",
        "total_companies",
        "total_colleges",
    )


COLLEGE_PERFORMANCE_KEYS = [
    "college_id", "college_name", "college_tier", "college_category", "college_ownership",
    "college_city", "college_state", "program", "branch", "grad_year",
]


def college_performance(fact: DataFrame, dim_college: DataFrame, dim_student: DataFrame) -> DataFrame:
    """Offers, students, joining and pay per college, program, branch and year."""
    joined = fact.join(_college_attrs(dim_college), "sk_college").join(
        dim_student.select("sk_student", "program", "branch", "grad_year"), "sk_student"
    )
    agg = joined.groupBy(*COLLEGE_PERFORMANCE_KEYS).agg(
        *_counts(),
        F.count_distinct("student_id").alias("student_count"),
        mean_2dp("ctc_lpa").alias("avg_ctc"),
        exact_median_2dp("ctc_lpa").alias("median_ctc"),
        F.min("ctc_lpa").alias("min_ctc"),
        F.max("ctc_lpa").alias("max_ctc"),
    )
    return agg.select(
        *COLLEGE_PERFORMANCE_KEYS,
        "total_offers",
        "student_count",
        "accepted_offers",
        "joined_offers",
        rate_pct("joined_offers", "student_count").alias("placement_rate_pct"),
        "avg_ctc",
        "median_ctc",
        "min_ctc",
        "max_ctc",
    )


COMPANY_INSIGHTS_KEYS = [
    "company_id", "company_name", "industry", "size_band", "company_hiring_city",
    "company_hiring_state", "role_title", "offer_level", "hiring_mode",
]


def company_insights(fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Offers, acceptance, joining and pay per company version, role, level and mode."""
    joined = fact.join(_company_attrs(dim_company), "sk_company")
    agg = joined.groupBy(*COMPANY_INSIGHTS_KEYS).agg(
        *_counts(),
        mean_2dp("ctc_lpa").alias("avg_ctc"),
        exact_median_2dp("ctc_lpa").alias("median_ctc"),
        mean_2dp("monthly_stipend").alias("avg_monthly_stipend"),
    )
    return agg.select(
        *COMPANY_INSIGHTS_KEYS,
        "total_offers",
        "accepted_offers",
        "joined_offers",
        rate_pct("accepted_offers", "total_offers").alias("acceptance_rate_pct"),
        rate_pct("joined_offers", "accepted_offers").alias("join_conversion_rate_pct"),
        "avg_ctc",
        "median_ctc",
        "avg_monthly_stipend",
    )
