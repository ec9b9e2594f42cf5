"""The declared column tests of every layer (76 in all).

Not-null and accepted-values tests of one table are computed in a single
aggregation over it; unique tests group by the column; relationship tests
are anti joins. All results are unioned into one table of test outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans.cleaning import hashed_in_shares
from campusflow.plans.feeds import OFFER_STATUSES

NN, UNIQUE, ACCEPTED, REL = "not_null", "unique", "accepted_values", "relationships"

# (table, column, test, argument). Relationship arguments name the parent
# table and column; accepted-values arguments list the allowed values.
COLUMN_TESTS = (
    ("stage_students", "student_id", NN, None),
    ("stage_students", "cgpa", NN, None),
    ("stage_colleges", "college_id", NN, None),
    ("stage_companies", "company_id", NN, None),
    ("stage_offers", "offer_id", NN, None),
    ("stage_offers", "offer_line_id", NN, None),
    ("stage_offers", "student_id", NN, None),
    ("stage_offers", "college_id", NN, None),
    ("stage_offers", "company_id", NN, None),
    ("stage_offers", "ctc_lpa", NN, None),
    ("stage_offers", "offer_status", NN, None),
    ("stage_offers", "offer_status", ACCEPTED, OFFER_STATUSES),
    ("clean_students", "student_id", UNIQUE, None),
    ("clean_students", "student_id", NN, None),
    ("clean_students", "cgpa_band", NN, None),
    ("clean_colleges", "college_id", UNIQUE, None),
    ("clean_colleges", "college_id", NN, None),
    ("clean_companies", "company_id", UNIQUE, None),
    ("clean_companies", "company_id", NN, None),
    ("clean_offers", "offer_id", NN, None),
    ("clean_offers", "student_id", NN, None),
    ("clean_offers", "student_id", REL, ("clean_students", "student_id")),
    ("clean_offers", "college_id", NN, None),
    ("clean_offers", "college_id", REL, ("clean_colleges", "college_id")),
    ("clean_offers", "company_id", NN, None),
    ("clean_offers", "company_id", REL, ("clean_companies", "company_id")),
    ("clean_offers", "is_joined", NN, None),
    ("clean_offers", "is_joined", ACCEPTED, (0, 1)),
    ("dim_student", "sk_student", UNIQUE, None),
    ("dim_student", "sk_student", NN, None),
    ("dim_student", "student_id", NN, None),
    ("dim_student", "hash_diff", NN, None),
    ("dim_student", "eff_start_ts", NN, None),
    ("dim_student", "eff_end_ts", NN, None),
    ("dim_student", "is_current", NN, None),
    ("dim_company", "sk_company", UNIQUE, None),
    ("dim_company", "sk_company", NN, None),
    ("dim_company", "company_id", NN, None),
    ("dim_company", "hash_diff", NN, None),
    ("dim_company", "eff_start_ts", NN, None),
    ("dim_company", "eff_end_ts", NN, None),
    ("dim_company", "is_current", NN, None),
    ("dim_college", "sk_college", UNIQUE, None),
    ("dim_college", "sk_college", NN, None),
    ("dim_college", "college_id", UNIQUE, None),
    ("dim_college", "college_id", NN, None),
    ("dim_date", "sk_date", UNIQUE, None),
    ("dim_date", "sk_date", NN, None),
    ("dim_date", "date_value", UNIQUE, None),
    ("dim_date", "date_value", NN, None),
    ("fact_placement", "sk_fact_placement", UNIQUE, None),
    ("fact_placement", "sk_fact_placement", NN, None),
    ("fact_placement", "offer_id", NN, None),
    ("fact_placement", "offer_line_id", NN, None),
    ("fact_placement", "sk_offer_date", NN, None),
    ("fact_placement", "sk_offer_date", REL, ("dim_date", "sk_date")),
    ("fact_placement", "sk_student", NN, None),
    ("fact_placement", "sk_student", REL, ("dim_student", "sk_student")),
    ("fact_placement", "sk_company", NN, None),
    ("fact_placement", "sk_company", REL, ("dim_company", "sk_company")),
    ("fact_placement", "sk_college", NN, None),
    ("fact_placement", "sk_college", REL, ("dim_college", "sk_college")),
    ("fact_placement", "ctc_lpa", NN, None),
    ("fact_placement", "is_joined", NN, None),
    ("fact_placement", "is_joined", ACCEPTED, (0, 1)),
    ("fact_placement", "offer_status", NN, None),
    ("fact_placement", "offer_status", ACCEPTED, OFFER_STATUSES),
    ("executive_summary", "total_offers", NN, None),
    ("executive_summary", "avg_ctc", NN, None),
    ("college_performance", "college_id", NN, None),
    ("college_performance", "college_name", NN, None),
    ("company_insights", "company_id", NN, None),
    ("company_insights", "company_name", NN, None),
    ("offer_explorer", "offer_id", NN, None),
    ("offer_explorer", "student_id", NN, None),
    ("offer_explorer", "ctc_lpa", NN, None),
)


def run_column_tests(spark: SparkSession, tables: dict[str, DataFrame], tests=COLUMN_TESTS) -> DataFrame:
    """One row per test: test_no, table_name, column_name, test, failures, status.

    failures counts failing rows (not-null, accepted values, relationships) or
    repeated values (unique)."""
    parts: list[DataFrame] = []
    numbered = list(enumerate(tests, start=1))
    by_table: dict[str, list] = {}
    for no, (table, column, kind, arg) in numbered:
        if kind in (NN, ACCEPTED):
            by_table.setdefault(table, []).append((no, column, kind, arg))
    for table, items in by_table.items():
        exprs = []
        for no, column, kind, arg in items:
            c = F.col(column)
            cond = c.isNull() if kind == NN else (c.isNotNull() & ~c.isin(*arg))
            exprs.append(F.count_if(cond).alias(f"t{no}"))
        row = tables[table].agg(*exprs)
        parts.append(
            row.select(
                F.explode(
                    F.array(*[F.struct(F.lit(no).alias("test_no"), F.col(f"t{no}").alias("failures")) for no, *_ in items])
                ).alias("_t")
            ).select("_t.*")
        )
    for no, (table, column, kind, arg) in numbered:
        if kind == UNIQUE:
            dup = tables[table].where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
            parts.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(no).alias("test_no"), "failures"))
        elif kind == REL:
            parent, field = arg
            p = tables[parent].select(F.col(field).alias("_pk"))
            p = hashed_in_shares(p) if parent in ("clean_students", "dim_student") else p
            orphaned = tables[table].where(F.col(column).isNotNull()).join(p, F.col(column) == F.col("_pk"), "left_anti")
            parts.append(orphaned.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(no).alias("test_no"), "failures"))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    catalog = spark.createDataFrame(
        [(no, t, c, k) for no, (t, c, k, _) in numbered], "test_no int, table_name string, column_name string, test string"
    )
    out = catalog.join(results.withColumn("test_no", F.col("test_no").cast("int")), "test_no", "left")
    return out.select(
        "test_no",
        "table_name",
        "column_name",
        "test",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "PASS").otherwise("FAIL").alias("status"),
    ).orderBy("test_no")
