"""Week-by-week views of the feeds: the offer funnel as it stood after each
batch, raw-check violations per batch, and offer lines the incremental fact
never received."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.measures import rate_pct
from campusflow.operators.dedup import latest_per_key
from campusflow.plans.cleaning import LATEST_BY, hashed_in_shares, outcome_flags, valid_offers
from campusflow.plans.fact import FACT_KEY

RAW_CHECKS = (
    "dq_duplicate_students", "dq_duplicate_colleges", "dq_duplicate_companies", "dq_duplicate_offers",
    "dq_null_student_fields", "dq_cgpa_range", "dq_ctc_positive", "dq_offer_status",
    "dq_orphan_student", "dq_orphan_college", "dq_orphan_company", "dq_date_order",
)


def weekly_funnel(staged_offers: DataFrame) -> DataFrame:
    """Offer lines, accepted and joined lines as they stood after each batch.

    The state of a line after batch b is its latest valid row over batches
    <= b. Rather than copying every line into every later week, each line
    contributes only where its state changes: +1 to the new state's counts
    and -1 to the old one's, and the per-batch deltas (one row per batch)
    are summed cumulatively.
    """
    rows = outcome_flags(valid_offers(staged_offers))
    by = ["_order", "batch_id"]
    per_batch = latest_per_key(
        rows.withColumn("_order", F.struct(*LATEST_BY)), [*FACT_KEY, "batch_id"], ["_order"], deal_by=FACT_KEY
    ).select(*FACT_KEY, "batch_id", "_order", "is_accepted", "is_joined")
    w_run = Window.partitionBy(*FACT_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = Window.partitionBy(*FACT_KEY).orderBy("batch_id")
    state = per_batch.select(
        *FACT_KEY,
        "batch_id",
        F.max(F.struct("_order", "is_accepted", "is_joined")).over(w_run).alias("_s"),
    ).select(*FACT_KEY, "batch_id", F.col("_s.is_accepted").alias("acc"), F.col("_s.is_joined").alias("joi"))
    prev_acc = F.lag("acc").over(w)
    prev_joi = F.lag("joi").over(w)
    first = F.lag("batch_id").over(w).isNull()
    deltas = state.select(
        "batch_id",
        F.when(first, 1).otherwise(0).alias("d_lines"),
        (F.col("acc") - F.coalesce(prev_acc, F.lit(0))).alias("d_acc"),
        (F.col("joi") - F.coalesce(prev_joi, F.lit(0))).alias("d_joi"),
    )
    weekly = deltas.groupBy("batch_id").agg(
        F.sum("d_lines").alias("d_lines"), F.sum("d_acc").alias("d_acc"), F.sum("d_joi").alias("d_joi")
    )
    w_all = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per batch: an unpartitioned window over the weekly totals is
    # bounded by the number of batches, not by the data.
    out = weekly.select(
        "batch_id",
        F.sum("d_lines").over(w_all).cast("bigint").alias("offer_lines"),
        F.sum("d_acc").over(w_all).cast("bigint").alias("accepted_lines"),
        F.sum("d_joi").over(w_all).cast("bigint").alias("joined_lines"),
    )
    return out.select(
        "*",
        rate_pct("accepted_lines", "offer_lines").alias("acceptance_rate_pct"),
        rate_pct("joined_lines", "accepted_lines").alias("join_conversion_rate_pct"),
    ).orderBy("batch_id")


def company_funnel(lines: DataFrame, company_lists: DataFrame, dim_company: DataFrame, batches: list[str]) -> DataFrame:
    """Offer, accepted and joined lines of each company version as they stood after each batch.

    `lines` holds every state of an offer line with the batches `_from` which and
    `_until` which (null: still) it was the latest. A state's company version changes
    when the company gets a new one, so the state is divided at these batches; only
    the few divisions of one line are in a row. Each adds its counts to a version where
    it begins and takes them away where it ends, and running sums give every batch.
    """
    versions = company_lists.select(F.col("company_id").alias("_company"), "versions")
    held = lines.join(versions, F.col("company_id") == F.col("_company"))
    # Batches in which the state begins or the company's versions change while it lasts.
    begins = "array_sort(array_distinct(concat(array(_from), filter(transform(versions, v -> v.opened_in), b -> b > _from AND (_until IS NULL OR b < _until)))))"
    known = "filter(versions, v -> v.opened_in <= b)"
    open_ = f"array_max(transform({known}, v -> struct(v.opened_in, v.sk))).sk"
    valid = f"get(filter({known}, v -> v.first_day <= offer_date AND (v.end_day IS NULL OR v.closed_in > b OR offer_date < v.end_day)), 0).sk"
    spans = held.select("is_accepted", "is_joined", "_until", F.expr(f"transform({begins}, b -> struct(b AS batch, coalesce({valid}, {open_}) AS sk))").alias("spans"))
    moves = """flatten(transform(spans, (s, i) -> array(struct(s.batch AS batch_id, s.sk AS sk, 1 AS change),
        struct(coalesce(get(spans, i + 1).batch, _until) AS batch_id, s.sk AS sk, -1 AS change))))"""
    moved = spans.select("is_accepted", "is_joined", F.explode(F.expr(moves)).alias("m")).where("m.batch_id IS NOT NULL")
    sums = {"total_offers": "m.change", "accepted_offers": "m.change * is_accepted", "joined_offers": "m.change * is_joined"}
    weekly = moved.groupBy(F.col("m.sk").alias("sk_company"), F.col("m.batch_id").alias("since")).agg(*(F.sum(F.expr(e)).alias(n) for n, e in sums.items()))
    by_version = Window.partitionBy("sk_company").orderBy("since")
    running = by_version.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = weekly.select("sk_company", "since", F.lead("since").over(by_version).alias("next"), *(F.sum(n).over(running).alias(n) for n in sums)).where("total_offers > 0")
    later = F.filter(F.array(*map(F.lit, batches)), lambda b: (b >= F.col("since")) & (F.col("next").isNull() | (b < F.col("next"))))
    each = totals.withColumn("batch_id", F.explode(later))
    attributes = ["company_id", "company_name", "industry", "size_band", "hiring_city", "hiring_state", "status"]
    out = each.join(dim_company.select("sk_company", *attributes), "sk_company")
    rates = rate_pct("accepted_offers", "total_offers").alias("acceptance_rate_pct"), rate_pct("joined_offers", "accepted_offers").alias("join_conversion_rate_pct")
    return out.select("batch_id", "sk_company", *attributes, *sums, *rates)


def quality_trend(results: dict[str, DataFrame]) -> DataFrame:
    """Violations of each raw check per batch (batches with none are absent)."""
    parts = [results[name].select("batch_id", F.lit(name).alias("check_name")) for name in RAW_CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("batch_id", "check_name").agg(F.count(F.lit(1)).alias("violations")).orderBy("batch_id", "check_name")


def missed_lines(clean_offers: DataFrame, incremental_fact: DataFrame, first_valid: dict[str, DataFrame]) -> DataFrame:
    """Cleaned offer lines absent from the incremental fact, with the batch in
    which each parent first had a valid row. A line is missed when its row
    was loaded before a parent became valid, so the marks had passed it."""
    missing = clean_offers.join(incremental_fact.select(*FACT_KEY), list(FACT_KEY), "left_anti")
    out = missing
    for key, first in first_valid.items():
        first = hashed_in_shares(first) if key == "student_id" else first
        out = out.join(first.withColumnRenamed(f"_first_{key}", f"{key.split('_')[0]}_first_batch"), key, "left")
    return out.select(
        *FACT_KEY, "student_id", "college_id", "company_id", "batch_id", "load_ts", "updated_at",
        "student_first_batch", "college_first_batch", "company_first_batch",
    )
