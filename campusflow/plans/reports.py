"""Dashboard queries over the offer explorer and the aggregate views."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.measures import mean_2dp
from campusflow.operators.facets import facet_filter, facet_values

# Filters of the offer explorer page, in display order.
FACETS = ["college_name", "college_tier", "company_name", "industry", "program", "branch", "offer_status", "job_city"]

# Selections used when none are given.
DEFAULT_SELECTIONS = {"college_tier": ("Tier-1", "Tier-2"), "offer_status": ("ACCEPTED", "JOINED")}

TOP_K = 7


def offers_by_status(explorer: DataFrame) -> DataFrame:
    return explorer.groupBy("offer_status").agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.desc("cnt"))


def avg_ctc_by_level(explorer: DataFrame) -> DataFrame:
    return explorer.groupBy("offer_level").agg(mean_2dp("ctc_lpa").alias("avg_ctc")).orderBy(F.desc("avg_ctc"))


def top_recruiters(explorer: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top company names by offer lines, then mean pay, then name."""
    agg = explorer.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("offers"), mean_2dp("ctc_lpa").alias("avg_ctc")
    )
    return agg.orderBy(F.desc("offers"), F.desc_nulls_last("avg_ctc"), F.asc_nulls_last("company_name")).limit(k)


def offer_timeline(explorer: DataFrame) -> DataFrame:
    return explorer.groupBy("offer_date").agg(F.count(F.lit(1)).alias("offers")).orderBy("offer_date")


def placement_rate_by_college(performance: DataFrame) -> DataFrame:
    """Regroups college performance by college name: 100 * joined / students
    (0 students read as 1), rounded to one place with ties to even."""
    agg = (
        performance.where(F.col("college_name").isNotNull())
        .groupBy("college_name")
        .agg(
            F.sum("joined_offers").cast("bigint").alias("joined"),
            F.sum("student_count").cast("bigint").alias("students"),
        )
    )
    den = F.when(F.col("students") == 0, F.lit(1)).otherwise(F.col("students"))
    rate = F.bround(F.lit(100.0) * F.col("joined") / den, 1)
    return agg.withColumn("rate", rate.cast("double")).orderBy("rate")


def offers_by_tier(explorer: DataFrame) -> DataFrame:
    agg = explorer.groupBy("college_tier").agg(F.count(F.lit(1)).alias("offers"), mean_2dp("ctc_lpa").alias("avg_ctc"))
    return agg.orderBy(F.asc_nulls_last("college_tier"))


def avg_ctc_by_branch(explorer: DataFrame) -> DataFrame:
    return explorer.groupBy("branch").agg(mean_2dp("ctc_lpa").alias("avg_ctc")).orderBy(F.desc("avg_ctc"))


def offers_by_grad_year(explorer: DataFrame) -> DataFrame:
    return explorer.groupBy("grad_year").agg(F.count(F.lit(1)).alias("offers")).orderBy(F.asc_nulls_last("grad_year"))


def offers_by_industry(insights: DataFrame) -> DataFrame:
    return (
        insights.where(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.sum("total_offers").cast("bigint").alias("total_offers"))
        .orderBy(F.desc("total_offers"))
    )


def top_job_cities(explorer: DataFrame, k: int = TOP_K) -> DataFrame:
    agg = explorer.groupBy("job_city").agg(F.count(F.lit(1)).alias("offers"))
    return agg.orderBy(F.desc("offers"), F.asc_nulls_last("job_city")).limit(k)


def explorer_facet_values(explorer: DataFrame) -> DataFrame:
    return facet_values(explorer, FACETS)


def filtered_offers(explorer: DataFrame, selections: Mapping[str, Iterable] | None = None) -> DataFrame:
    sel = DEFAULT_SELECTIONS if selections is None else selections
    unknown = set(sel) - set(FACETS)
    if unknown:
        raise ValueError(f"not explorer facets: {sorted(unknown)}")
    return facet_filter(explorer, sel)


def filtered_kpis(filtered: DataFrame) -> DataFrame:
    """Row count, unrounded mean pay, accepted and joined lines (0, NULL, 0, 0 when empty)."""
    return filtered.agg(
        F.count(F.lit(1)).alias("filtered_offers"),
        F.avg(F.col("ctc_lpa").cast("double")).alias("avg_ctc"),
        F.coalesce(F.sum("is_accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce(F.sum("is_joined"), F.lit(0)).cast("bigint").alias("joined"),
    )


COLLEGE_DETAIL_COLUMNS = [
    "college_name", "college_tier", "college_city", "program", "branch", "total_offers",
    "accepted_offers", "joined_offers", "placement_rate_pct", "avg_ctc",
]
RECRUITER_DETAIL_COLUMNS = [
    "company_name", "industry", "size_band", "role_title", "offer_level", "total_offers",
    "accepted_offers", "joined_offers", "acceptance_rate_pct", "avg_ctc",
]
OFFER_DETAIL_COLUMNS = [
    "offer_id", "offer_date", "student_id", "program", "branch", "cgpa_band", "college_name",
    "college_tier", "company_name", "industry", "role_title", "offer_level", "ctc_lpa", "job_city",
    "offer_status",
]


def college_detail_table(performance: DataFrame) -> DataFrame:
    return performance.select(*COLLEGE_DETAIL_COLUMNS)


def recruiter_detail_table(insights: DataFrame) -> DataFrame:
    return insights.select(*RECRUITER_DETAIL_COLUMNS)


def offer_detail_table(filtered: DataFrame) -> DataFrame:
    return filtered.select(*OFFER_DETAIL_COLUMNS)
