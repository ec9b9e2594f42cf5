"""Data-quality checks of the raw feeds and the star.

Raw checks run on loaded rows: raw rows minus over-wide ones, text trimmed
with missing-value tokens as NULL (case kept), numeric fields parsed.
Checks only report: nothing is removed and a run never fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.keys import timestamp_literal

from campusflow.functions.keys import surrogate_key
from campusflow.functions.parse import lenient_date
from campusflow.operators.rules import duplicate_keys, orphans, violations
from campusflow.plans.feeds import OFFER_STATUSES

ROW_ID = ["file_name", "row_number", "batch_id"]
OFFER_ID = [*ROW_ID, "offer_id", "offer_line_id"]


def dq_duplicate_students(students: DataFrame) -> DataFrame:
    return duplicate_keys(students, ["student_id"], within=["batch_id"])


def dq_duplicate_colleges(colleges: DataFrame) -> DataFrame:
    return duplicate_keys(colleges, ["college_id"], within=["batch_id"])


def dq_duplicate_companies(companies: DataFrame) -> DataFrame:
    return duplicate_keys(companies, ["company_id"], within=["batch_id"])


def dq_duplicate_offers(offers: DataFrame) -> DataFrame:
    return duplicate_keys(offers, ["offer_id", "offer_line_id"], within=["batch_id"])


# What the row rules reject.
def missing_student_fields() -> Column:
    return F.expr("student_id IS NULL OR college_id IS NULL OR grad_year IS NULL OR cgpa IS NULL")


def cgpa_out_of_range() -> Column:
    return F.expr("cgpa < 0 OR cgpa > 10")


def no_positive_ctc() -> Column:
    return F.expr("ctc_lpa IS NULL OR ctc_lpa <= 0")


def unknown_status() -> Column:
    return F.col("offer_status").isNotNull() & ~F.upper("offer_status").isin(*OFFER_STATUSES)


def joins_before_offer() -> Column:
    return lenient_date("expected_join_date") < lenient_date("offer_date")


def dq_null_student_fields(students: DataFrame) -> DataFrame:
    return violations(students, missing_student_fields(), [*ROW_ID, "student_id"])


def dq_cgpa_range(students: DataFrame) -> DataFrame:
    return violations(students, cgpa_out_of_range(), [*ROW_ID, "student_id", "cgpa"])


def dq_ctc_positive(offers: DataFrame) -> DataFrame:
    return violations(offers, no_positive_ctc(), [*OFFER_ID, "ctc_lpa"])


def dq_offer_status(offers: DataFrame) -> DataFrame:
    return violations(offers, unknown_status(), [*OFFER_ID, "offer_status"])


def dq_orphan_student(offers: DataFrame, students: DataFrame) -> DataFrame:
    return orphans(offers, "student_id", students, "student_id", [*OFFER_ID, "student_id"])


def dq_orphan_college(offers: DataFrame, colleges: DataFrame) -> DataFrame:
    return orphans(offers, "college_id", colleges, "college_id", [*OFFER_ID, "college_id"])


def dq_orphan_company(offers: DataFrame, companies: DataFrame) -> DataFrame:
    return orphans(offers, "company_id", companies, "company_id", [*OFFER_ID, "company_id"])


def dq_date_order(offers: DataFrame) -> DataFrame:
    return violations(offers, joins_before_offer(), [*OFFER_ID, "offer_date", "expected_join_date"])


def dq_star_integrity(
    fact: DataFrame, dim_student: DataFrame, dim_company: DataFrame, dim_college: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Fact rows whose student, company, college or offer-date key is NULL or
    has no dimension row; each violating row once. Dimension keys are unique,
    so the lookups never multiply fact rows, and without an aggregate below the
    joins Spark can split a key that many rows share."""
    out = fact
    checks = (
        ("sk_student", dim_student, "sk_student"),
        ("sk_company", dim_company, "sk_company"),
        ("sk_college", dim_college, "sk_college"),
        ("sk_offer_date", dim_date, "sk_date"),
    )
    missing = F.lit(False)
    for i, (fk, dim, pk) in enumerate(checks):
        flag = f"_has_{i}"
        keys = dim.select(F.col(pk).alias(f"_k{i}")).withColumn(flag, F.lit(True))
        out = out.join(keys, F.col(fk) == F.col(f"_k{i}"), "left")
        missing = missing | F.col(flag).isNull()
    return out.where(missing).select("sk_fact_placement", "offer_id", "offer_line_id")


def dq_scd2_current(dim_student: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Current versions whose end is not the open-ended 9999-12-31."""
    def bad(dim, sk, name):
        cond = F.col("is_current") & ~F.coalesce(F.to_date("eff_end_ts") == F.lit("9999-12-31").cast("date"), F.lit(False))
        return dim.where(cond).select(F.col(sk).alias("sk"), F.lit(name).alias("dimension"))

    return bad(dim_student, "sk_student", "student").unionByName(bad(dim_company, "sk_company", "company"))


# The fourteen checks of a quality audit, in order, with the table each reports on.
CHECKS = (
    (1, "dq_duplicate_students", "RAW_STUDENTS"),
    (2, "dq_duplicate_colleges", "RAW_COLLEGES"),
    (3, "dq_duplicate_companies", "RAW_COMPANIES"),
    (4, "dq_duplicate_offers", "RAW_OFFERS"),
    (5, "dq_null_student_fields", "RAW_STUDENTS"),
    (6, "dq_cgpa_range", "RAW_STUDENTS"),
    (7, "dq_ctc_positive", "RAW_OFFERS"),
    (8, "dq_offer_status", "RAW_OFFERS"),
    (9, "dq_orphan_student", "RAW_OFFERS"),
    (10, "dq_orphan_college", "RAW_OFFERS"),
    (11, "dq_orphan_company", "RAW_OFFERS"),
    (12, "dq_date_order", "RAW_OFFERS"),
    (13, "dq_star_integrity", "FACT_PLACEMENT"),
    (14, "dq_scd2_current", "DIM_STUDENT_AND_COMPANY"),
)

AUDIT_FILE = "DATA_QUALITY_AUDIT"
AUDIT_ENTITY = "ALL_ENTITIES"


#: Each check with the tables that it reads: raw feeds, and tables of the star.
READS = {
    "dq_duplicate_students": (dq_duplicate_students, ("students",)),
    "dq_duplicate_colleges": (dq_duplicate_colleges, ("colleges",)),
    "dq_duplicate_companies": (dq_duplicate_companies, ("companies",)),
    "dq_duplicate_offers": (dq_duplicate_offers, ("offers",)),
    "dq_null_student_fields": (dq_null_student_fields, ("students",)),
    "dq_cgpa_range": (dq_cgpa_range, ("students",)),
    "dq_ctc_positive": (dq_ctc_positive, ("offers",)),
    "dq_offer_status": (dq_offer_status, ("offers",)),
    "dq_orphan_student": (dq_orphan_student, ("offers", "students")),
    "dq_orphan_college": (dq_orphan_college, ("offers", "colleges")),
    "dq_orphan_company": (dq_orphan_company, ("offers", "companies")),
    "dq_date_order": (dq_date_order, ("offers",)),
    "dq_star_integrity": (dq_star_integrity, ("fact", "dim_student", "dim_company", "dim_college", "dim_date")),
    "dq_scd2_current": (dq_scd2_current, ("dim_student", "dim_company")),
}


def reject_rows(results: dict[str, DataFrame], batch_id: str, rejected_at: dt.datetime, run_id: str) -> DataFrame:
    """Every violating row of every check as one rejects table: batch_id,
    entity, the row as a JSON array of its values as text, reason, time."""
    parts = []
    for no, name, entity in CHECKS:
        df = results[name]
        payload = F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))
        parts.append(
            df.select(
                F.lit(no).alias("check_no"),
                F.lit(entity).alias("entity"),
                payload.alias("source_row"),
                F.lit(name).alias("reject_reason"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.expr("uuid()").alias("reject_key"),
        F.lit(run_id).alias("run_id"),
        F.lit(batch_id).alias("batch_id"),
        "check_no",
        "entity",
        "source_row",
        "reject_reason",
        timestamp_literal(rejected_at).alias("rejected_at"),
    )


def check_summary(spark: SparkSession, rejects: DataFrame) -> DataFrame:
    """One row per check, also for those that found nothing."""
    checks = spark.createDataFrame(list(CHECKS), "check_no int, check_name string, entity string")
    counts = rejects.groupBy("check_no").agg(F.count(F.lit(1)).alias("n"))
    out = checks.join(counts, "check_no", "left").withColumn("violations", F.coalesce("n", F.lit(0)).cast("bigint"))
    return out.select(
        "check_no",
        "check_name",
        "entity",
        "violations",
        F.when(F.col("violations") == 0, "PASSED").otherwise("FAILED").alias("status"),
    ).orderBy("check_no")


def audit_row(spark: SparkSession, summary: DataFrame, batch_id: str, run_time: dt.datetime) -> DataFrame:
    """The quality run's load-audit row: total violations, SUCCESS when none."""
    total = summary.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("row_count"))
    return total.select(
        surrogate_key(F.lit(batch_id), F.lit(AUDIT_FILE), F.lit(run_time.isoformat())).alias("audit_id"),
        F.lit(batch_id).alias("batch_id"),
        F.lit(AUDIT_FILE).alias("file_name"),
        F.lit(AUDIT_ENTITY).alias("entity"),
        timestamp_literal(run_time).alias("load_ts"),
        "row_count",
        F.when(F.col("row_count") == 0, "SUCCESS").otherwise("WARNING").alias("status"),
        F.when(F.col("row_count") > 0, F.format_string("%d quality violations", F.col("row_count"))).alias("error_msg"),
    )
