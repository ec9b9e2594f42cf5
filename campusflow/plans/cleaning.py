"""Cleaned tables: one valid, latest row per business key.

Validity filters run before the latest row is chosen, so when the newest row
of a key is invalid an older valid row wins. Ties on the update time are
broken by load time, then file name, then row number, all descending; a NULL
update time never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.dedup import latest_per_key
from campusflow.plans.feeds import COLLEGES, COMPANIES, OFFER_STATUSES, OFFERS, STUDENTS

# Latest-row order of entities that carry an update time, and of colleges.
LATEST_BY = ("updated_at", "load_ts", "file_name", "row_number")
COLLEGE_LATEST_BY = ("load_ts", "file_name", "row_number")

# Grade bands: first matching lower bound wins, anything else is the last band.
CGPA_BANDS = ((9, "9+ Excellent"), (8, "8-9 Very Good"), (7, "7-8 Good"))
CGPA_BAND_DEFAULT = "6-7 Average"

# Defaults for missing college and company attributes.
COLLEGE_DEFAULTS = {"ownership": "Unknown", "tier": "Tier-3", "category": "General", "status": "ACTIVE"}
COMPANY_DEFAULTS = {"industry": "Other", "hq_country": "India", "size_band": "Medium", "status": "ACTIVE"}

STUDENT_COLUMNS = [
    "student_id", "first_name", "last_name", "gender", "dob", "college_id", "program", "branch",
    "grad_year", "cgpa", "cgpa_band", "city", "state", "country", "segment", "updated_at",
]
COLLEGE_COLUMNS = list(COLLEGES.columns)
COMPANY_COLUMNS = list(COMPANIES.columns)
OFFER_COLUMNS = [
    "offer_id", "offer_line_id", "offer_date", "expected_join_date", "student_id", "company_id",
    "college_id", "role_title", "offer_level", "ctc_lpa", "monthly_stipend", "job_city",
    "hiring_mode", "offer_status", "is_joined", "is_accepted", "updated_at",
]


def band(col, bands=CGPA_BANDS, default=CGPA_BAND_DEFAULT):
    """Label of the first band whose lower bound the value reaches."""
    expr = None
    for lower, label in bands:
        cond = F.col(col) >= F.lit(lower)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def valid_students(staged: DataFrame) -> DataFrame:
    """Staged students with a key and a grade in [0, 10], with the grade band."""
    ok = F.col("student_id").isNotNull() & F.col("cgpa").between(0, 10)
    return staged.where(ok).withColumn("cgpa_band", band("cgpa"))


def valid_colleges(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("college_id").isNotNull())


def valid_companies(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("company_id").isNotNull())


def valid_offers(staged: DataFrame) -> DataFrame:
    """Offer lines passing the row-level rules (parents are checked separately)."""
    ok = (
        F.col("offer_id").isNotNull()
        & F.col("offer_line_id").isNotNull()
        & (F.col("ctc_lpa") > 0)
        & F.col("offer_status").isin(*OFFER_STATUSES)
    )
    return staged.where(ok)


def outcome_flags(df: DataFrame) -> DataFrame:
    """is_joined: status JOINED or the source flag is 1; is_accepted: status
    ACCEPTED or JOINED. Both 0 otherwise, never NULL."""
    joined = (F.col("offer_status") == "JOINED") | F.coalesce(F.col("is_joined") == 1, F.lit(False))
    accepted = F.col("offer_status").isin("ACCEPTED", "JOINED")
    return df.withColumns(
        {
            "is_joined": F.when(joined, 1).otherwise(0).cast("int"),
            "is_accepted": F.when(accepted, 1).otherwise(0).cast("int"),
        }
    )


def clean_students(staged: DataFrame, tasks: int | None = None) -> DataFrame:
    latest = latest_per_key(valid_students(staged), STUDENTS.key, LATEST_BY, tasks=tasks)
    return latest.select(*STUDENT_COLUMNS, "load_ts", "batch_id")


def clean_colleges(staged: DataFrame) -> DataFrame:
    latest = latest_per_key(valid_colleges(staged), COLLEGES.key, COLLEGE_LATEST_BY)
    return fill_defaults(latest, COLLEGE_DEFAULTS).select(*COLLEGE_COLUMNS, "load_ts", "batch_id")


def clean_companies(staged: DataFrame) -> DataFrame:
    latest = latest_per_key(valid_companies(staged), COMPANIES.key, LATEST_BY)
    return fill_defaults(latest, COMPANY_DEFAULTS).select(*COMPANY_COLUMNS, "load_ts", "batch_id")


def require_parents(offers: DataFrame, students: DataFrame, colleges: DataFrame, companies: DataFrame) -> DataFrame:
    """Offer rows whose student, college and company exist (semi joins)."""
    out = offers
    for parent, key in ((hashed_in_shares(students.select("student_id")), "student_id"), (colleges, "college_id"), (companies, "company_id")):
        out = out.join(parent.select(key), key, "left_semi")
    return out


def hashed_in_shares(parents: DataFrame) -> DataFrame:
    """Let a join hold only a task's share of the students or other parents, as a hash table.

    Students grow with the offers. Spark underrates the size of their ids in a file and
    would send all of them to every task, or else sort the wide offer rows to join them.
    """
    return parents.hint("shuffle_hash")


def clean_offers(
    staged: DataFrame, students: DataFrame, colleges: DataFrame, companies: DataFrame, tasks: int | None = None
) -> DataFrame:
    candidates = require_parents(valid_offers(staged), students, colleges, companies)
    latest = latest_per_key(candidates, OFFERS.key, LATEST_BY, tasks=tasks)
    return outcome_flags(latest).select(*OFFER_COLUMNS, "load_ts", "batch_id")
