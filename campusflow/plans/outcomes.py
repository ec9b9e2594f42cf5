"""What became of offer rows, offer lines and students."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.dedup import latest_per_key
from campusflow.plans.cleaning import LATEST_BY, hashed_in_shares, require_parents, valid_offers
from campusflow.plans.fact import FACT_KEY
from campusflow.plans.feeds import OFFER_STATUSES, OFFERS
from campusflow.plans.staging import stage

ROW = ["file_name", "row_number", "batch_id"]
PARENTS = {"STUDENT": "student_id", "COLLEGE": "college_id", "COMPANY": "company_id"}


def offer_row_outcomes(raw_offers: DataFrame, students: DataFrame, colleges: DataFrame, companies: DataFrame) -> DataFrame:
    """One row for each line of the offer files: kept, superseded, invalid with all reasons, or skipped.

    The parents are the cleaned tables. Copies of a line are counted in `n_copies`.
    """
    needed = [*ROW, *FACT_KEY, *PARENTS.values(), "fits", "ctc_lpa", "offer_status", "updated_at", "load_ts"]
    rows = stage(raw_offers, OFFERS, keep_wide=True).groupBy(*needed).agg(F.count("*").alias("n_copies"))
    for (reason, key), parent in zip(PARENTS.items(), (hashed_in_shares(students), colleges, companies)):
        rows = rows.join(parent.select(F.col(key).alias(f"_{key}"), F.lit(True).alias(f"_has_{reason}")), F.col(key) == F.col(f"_{key}"), "left")
    statuses = ", ".join(f"'{s}'" for s in OFFER_STATUSES)
    failed = {
        "OFFER_KEY": "offer_id IS NULL OR offer_line_id IS NULL",
        **{reason: f"_has_{reason} IS NULL" for reason in PARENTS},
        "PAY": "ctc_lpa IS NULL OR ctc_lpa <= 0",
        "STATUS": f"offer_status IS NULL OR offer_status NOT IN ({statuses})",
    }
    reasons = F.expr("nullif(concat_ws(',', " + ", ".join(f"if({test}, '{reason}', NULL)" for reason, test in failed.items()) + "), '')")
    judged = rows.withColumn("reasons", F.when(F.col("fits"), reasons))
    out = [*ROW, *FACT_KEY, "n_copies"]
    # Only usable rows compete, so rows without a key don't gather in one group.
    usable = judged.where("fits AND reasons IS NULL")
    last = latest_per_key(usable, FACT_KEY, LATEST_BY).select(*ROW[:2], F.lit(True).alias("_kept"))
    sent = usable.join(last, ROW[:2], "left").select(*out, F.when(F.col("_kept"), "KEPT").otherwise("SUPERSEDED").alias("outcome"), "reasons")
    lost = judged.where("NOT fits OR reasons IS NOT NULL").select(*out, F.when(F.col("fits"), "INVALID").otherwise("SKIPPED").alias("outcome"), "reasons")
    return sent.unionByName(lost)


def offer_milestones(staged_offers: DataFrame, students: DataFrame, colleges: DataFrame, companies: DataFrame) -> DataFrame:
    """When each cleaned offer line first had each status, over all of its valid rows, and the days between.

    The line's last status and its first times are one aggregate, so a line that is
    sent many times is reduced before the shuffle, in any order.
    """
    reports = require_parents(valid_offers(staged_offers), students, colleges, companies)
    firsts = {f"{status.lower()}_at": F.min(F.when(F.col("offer_status") == status, F.col("updated_at"))) for status in OFFER_STATUSES}
    last = F.max(F.struct(*LATEST_BY, "offer_status"))["offer_status"].alias("offer_status")
    lines = reports.groupBy(*FACT_KEY).agg(last, *(first.alias(name) for name, first in firsts.items()))
    days = {"days_to_accept": F.date_diff(F.to_date("accepted_at"), F.to_date("offered_at")), "days_to_join": F.date_diff(F.to_date("joined_at"), F.to_date("accepted_at"))}
    return lines.select(*FACT_KEY, "offer_status", *firsts, *(n.alias(name) for name, n in days.items()))


def student_placement_status(students: DataFrame, offers: DataFrame) -> DataFrame:
    """One row for each cleaned student with the outcome of their offers and the best offer that reached it.

    Per student, the smallest of (outcome, pay, offer) in the wanted order is kept,
    so a student with many offers is reduced before the shuffle.
    """
    step = "CASE WHEN is_joined = 1 THEN 0 WHEN is_accepted = 1 THEN 1 WHEN offer_status = 'OFFERED' THEN 2 ELSE 3 END"
    rank = F.struct(F.expr(step).alias("step"), (-F.col("ctc_lpa")).alias("less_pay"), *FACT_KEY, "company_id", "ctc_lpa")
    best = offers.groupBy(F.col("student_id").alias("_student")).agg(F.count("*").alias("lines"), F.min(rank).alias("best"))
    outcome = F.expr("CASE best.step WHEN 0 THEN 'JOINED' WHEN 1 THEN 'ACCEPTED' WHEN 2 THEN 'OFFERED' ELSE 'UNPLACED' END").alias("outcome")
    line = [F.when(F.col("best.step") < 3, F.col(f"best.{c}")).alias(c) for c in (*FACT_KEY, "company_id", "ctc_lpa")]
    joined = students.join(best, F.col("student_id") == F.col("_student"), "left")
    return joined.select("student_id", "college_id", "program", "branch", "grad_year", "cgpa_band", F.coalesce("lines", F.lit(0)).alias("offer_lines"), outcome, *line)
