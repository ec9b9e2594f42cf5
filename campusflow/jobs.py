"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables (students, colleges, companies, offers, landed_lines, file_manifest
as Parquet) and returns its result as a DataFrame.

Each job builds what it needs from the raw tables in a fresh workspace under
the session's checkpoint folder, so jobs are independent and repeatable.
Time, batch id and role are parameters with fixed defaults, so results are
reproducible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans import governance, ingest, outcomes, quality, rejects, reload, reports, trends
from campusflow.plans.feeds import FEEDS
from campusflow.plans.history import public_history
from campusflow.plans.marts import EXPLORER_COLUMNS
from campusflow.plans.pipeline import ENTITIES, Pipeline
from campusflow.plans.raw import text_rows
from campusflow.plans.warehouse import Warehouse
from campusflow.operators import rules
from campusflow.plans.feeds import OFFER_STATUSES
from campusflow.sources.files import export_csv, read_csv_text
from campusflow.sources.tables import read_table, read_tables
from campusflow.workspace import Workspace, shared_folder

DEFAULT_ROLE = "ROLE_ANALYST"
DEFAULT_LOAD_TIME = dt.datetime(2025, 11, 10, 6, 0, 0)
LANDED_AT = dt.datetime(2025, 11, 11, 0, 0, 0)
DEFAULT_RUN_TIME = dt.datetime(2025, 11, 10, 7, 0, 0)


def _pipeline(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> Pipeline:
    """The given pipeline (to share built layers between jobs over the same
    source), else a new one over source_dir."""
    return pipeline if pipeline is not None else Pipeline.from_folder(spark, source_dir)


# staging
def stage_students(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).staged("students")


def stage_colleges(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).staged("colleges")


def stage_companies(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).staged("companies")


def stage_offers(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).staged("offers")


# cleaning
def clean_students(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).clean_students()


def clean_colleges(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).clean_colleges()


def clean_companies(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).clean_companies()


def clean_offers(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).clean_offers()


# history and dimensions
def student_history_scd2(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return public_history(_pipeline(spark, source_dir, pipeline).replayed_history("students"), "students")


def company_history_scd2(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return public_history(_pipeline(spark, source_dir, pipeline).replayed_history("companies"), "companies")


def _published(p: Pipeline, df: DataFrame, name: str) -> DataFrame:
    """Write a dimension as its own table (replacing an earlier one) and return it."""
    return p.ws.write(df, "published", name)


def dim_student(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    p = _pipeline(spark, source_dir, pipeline)
    return _published(p, p.dim_student(), "dim_student")


def dim_company(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    p = _pipeline(spark, source_dir, pipeline)
    return _published(p, p.dim_company(), "dim_company")


def dim_college(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    p = _pipeline(spark, source_dir, pipeline)
    return _published(p, p.dim_college(), "dim_college")


# fact and views
def fact_placement(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).fact()


def fact_placement_incremental(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).fact_incremental()


def offer_explorer(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).offer_explorer()


def executive_summary(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).executive_summary()


def college_performance(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).college_performance()


def company_insights(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).company_insights()


# dashboard reports
def offers_by_status(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.offers_by_status(_pipeline(spark, source_dir, pipeline).offer_explorer())


def avg_ctc_by_level(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.avg_ctc_by_level(_pipeline(spark, source_dir, pipeline).offer_explorer())


def top_recruiters(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.top_recruiters(_pipeline(spark, source_dir, pipeline).offer_explorer())


def offer_timeline(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.offer_timeline(_pipeline(spark, source_dir, pipeline).offer_explorer())


def placement_rate_by_college(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.placement_rate_by_college(_pipeline(spark, source_dir, pipeline).college_performance())


def offers_by_tier(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.offers_by_tier(_pipeline(spark, source_dir, pipeline).offer_explorer())


def avg_ctc_by_branch(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.avg_ctc_by_branch(_pipeline(spark, source_dir, pipeline).offer_explorer())


def offers_by_grad_year(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.offers_by_grad_year(_pipeline(spark, source_dir, pipeline).offer_explorer())


def offers_by_industry(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.offers_by_industry(_pipeline(spark, source_dir, pipeline).company_insights())


def top_job_cities(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.top_job_cities(_pipeline(spark, source_dir, pipeline).offer_explorer())


def facet_values(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.explorer_facet_values(_pipeline(spark, source_dir, pipeline).offer_explorer())


def facet_filtered_offers(spark: SparkSession, source_dir: str, selections=None, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).filtered_offers(selections)


def filtered_kpis(spark: SparkSession, source_dir: str, selections=None, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.filtered_kpis(_pipeline(spark, source_dir, pipeline).filtered_offers(selections))


def college_detail_table(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.college_detail_table(_pipeline(spark, source_dir, pipeline).college_performance())


def recruiter_detail_table(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.recruiter_detail_table(_pipeline(spark, source_dir, pipeline).company_insights())


def offer_detail_table(spark: SparkSession, source_dir: str, selections=None, pipeline: Pipeline | None = None) -> DataFrame:
    return reports.offer_detail_table(_pipeline(spark, source_dir, pipeline).filtered_offers(selections))


def explorer_csv_export(spark: SparkSession, source_dir: str, selections=None, pipeline: Pipeline | None = None) -> DataFrame:
    """Write the (optionally filtered) explorer as CSV and return the files read back as text."""
    p = _pipeline(spark, source_dir, pipeline)
    rows = p.offer_explorer() if selections is None else p.filtered_offers(selections)
    path = p.ws.path("explorer_csv")
    export_csv(rows, path)
    return read_csv_text(spark, path, EXPLORER_COLUMNS)


# governance
def masked_students(spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    return governance.masked_students(read_table(spark, source_dir, "students"), role)


def role_visible_colleges(spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE, pipeline: Pipeline | None = None) -> DataFrame:
    return governance.visible_colleges(_pipeline(spark, source_dir, pipeline).dim_college(), role)


def role_visible_companies(spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE, pipeline: Pipeline | None = None) -> DataFrame:
    return governance.visible_companies(_pipeline(spark, source_dir, pipeline).dim_company(), role)


def role_offer_explorer(spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).offer_explorer(role=role)


# quality checks
def _check(name: str):
    def run(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
        return _pipeline(spark, source_dir, pipeline).quality_check(name)

    run.__name__ = name
    run.__doc__ = f"The {name} quality check over the source tables."
    return run


dq_duplicate_students = _check("dq_duplicate_students")
dq_duplicate_colleges = _check("dq_duplicate_colleges")
dq_duplicate_companies = _check("dq_duplicate_companies")
dq_duplicate_offers = _check("dq_duplicate_offers")
dq_null_student_fields = _check("dq_null_student_fields")
dq_cgpa_range = _check("dq_cgpa_range")
dq_ctc_positive = _check("dq_ctc_positive")
dq_offer_status = _check("dq_offer_status")
dq_orphan_student = _check("dq_orphan_student")
dq_orphan_college = _check("dq_orphan_college")
dq_orphan_company = _check("dq_orphan_company")
dq_date_order = _check("dq_date_order")
dq_star_integrity = _check("dq_star_integrity")
dq_scd2_current = _check("dq_scd2_current")


def quality_audit_run(
    spark: SparkSession,
    source_dir: str,
    batch_id: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    pipeline: Pipeline | None = None,
    root: str | None = None,
) -> DataFrame:
    """Violations per check; rejected rows and an audit row join those of earlier runs in `root`."""
    p = pipeline or Pipeline.from_folder(spark, source_dir, Workspace(spark, root))
    if batch_id is None:
        batch_id = p.raw["offers"].agg(F.max("batch_id")).first()[0]
    summary, _ = p.quality_audit(batch_id, run_time)
    return summary


def rejects_log(spark: SparkSession, source_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME, root: str | None = None) -> DataFrame:
    """Every faulty feed row with its reason, as an audit of each weekly batch at its arrival finds it; appended to those kept in `root`."""
    return rejects.log_rejects(read_tables(spark, source_dir, ENTITIES), Workspace(spark, root), run_time).select(*rejects.REJECT_COLUMNS)


def schema_tests_run(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return _pipeline(spark, source_dir, pipeline).column_tests()


def expect_not_null(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    staged = _pipeline(spark, source_dir, pipeline).staged("offers")
    return rules.expect_not_null(staged, "offer_date", ["file_name", "row_number", "batch_id", "offer_id"])


def expect_unique(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return rules.expect_unique(_pipeline(spark, source_dir, pipeline).staged("students"), "student_id")


def expect_accepted_values(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    return rules.expect_accepted_values(_pipeline(spark, source_dir, pipeline).staged("offers"), "offer_status", OFFER_STATUSES)


def expect_relationship(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    p = _pipeline(spark, source_dir, pipeline)
    return rules.expect_relationship(
        p.clean_students(), "college_id", p.clean_colleges(), "college_id", ["student_id", "college_id"]
    )


# ingestion
def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landed_lines")


def parse_landed_csv(spark: SparkSession, source_dir: str, entity: str = "offers") -> DataFrame:
    return ingest.parse_landed_csv(_landed(spark, source_dir), entity)


def batch_ingest_landed_files(
    spark: SparkSession, source_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None
) -> DataFrame:
    """Load the landed batch into the four raw tables (replacing those published
    in `root`), append one audit row per landed file, and return the loaded
    offers rows."""
    ws = Workspace(spark, root)
    lines = _landed(spark, source_dir)
    raw = {e: ws.write(df, "raw", e) for e, df in ingest.load_batch(lines, load_time).items()}
    manifest = read_table(spark, source_dir, "file_manifest").join(
        lines.select("file_name").distinct(), "file_name", "left_semi"
    )
    landed_batch = manifest.agg(F.max("batch_id")).first()[0] or "unknown"
    counts = ingest.load_audit_counts(raw, manifest)
    ws.append(ingest.audit_records(counts, landed_batch, load_time), "load_audit")
    ws.publish({f"raw_{e}": ws.path("raw", e) for e in raw})
    return raw["offers"]


def load_audit_counts(
    spark: SparkSession,
    source_dir: str,
    run_batch_id: str = "batch_audit",
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Per-file loaded counts against the manifest; appended to the load audit in `root`."""
    ws = Workspace(spark, root)
    raw = read_tables(spark, source_dir, ENTITIES)
    counts = ws.write(ingest.load_audit_counts(raw, read_table(spark, source_dir, "file_manifest")), "audit_counts")
    ws.append(ingest.audit_records(counts, run_batch_id, run_time), "load_audit")
    return counts


def land_batch_files(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark)
    return ingest.land_batch_files(spark, read_table(spark, source_dir, "offers"), ws.path("landing"))


def offer_row_outcomes(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    """What became of every raw offer row, with all reasons for a loss."""
    p = _pipeline(spark, source_dir, pipeline)
    return outcomes.offer_row_outcomes(p.source("offers"), p.clean_students(), p.clean_colleges(), p.clean_companies())


def offer_milestones(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    """When each offer line was first offered, accepted, joined, rejected and withdrawn."""
    p = _pipeline(spark, source_dir, pipeline)
    return outcomes.offer_milestones(p.staged("offers"), p.clean_students(), p.clean_colleges(), p.clean_companies())


def student_placement_status(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    """Each student's outcome and best offer, also of those without any."""
    p = _pipeline(spark, source_dir, pipeline)
    return outcomes.student_placement_status(p.clean_students(), p.clean_offers())


def offers_weekly_funnel(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    """Offer lines, accepted and joined lines as they stood after each weekly batch."""
    return trends.weekly_funnel(_pipeline(spark, source_dir, pipeline).staged("offers"))


def offers_weekly_funnel_by_company(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    """The weekly funnel of each company version, to compare recruiters week by week."""
    return _pipeline(spark, source_dir, pipeline).company_funnel()


def quality_trend_by_batch(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    """Violations of each raw quality check per batch."""
    return trends.quality_trend(_pipeline(spark, source_dir, pipeline).quality_checks(trends.RAW_CHECKS))


def fact_placement_missed_lines(spark: SparkSession, source_dir: str, pipeline: Pipeline | None = None) -> DataFrame:
    """Cleaned offer lines the incremental fact never received."""
    p = _pipeline(spark, source_dir, pipeline)
    return trends.missed_lines(p.last_offer_states(), p.fact_incremental(), p.first_valid_batches())


def _all_rows(spark: SparkSession, source_dir: str, load_time: dt.datetime) -> dict[str, DataFrame]:
    """The raw feed rows and, as their last batch, the landed lines; all fields as text."""
    sent, lines = read_tables(spark, source_dir, ENTITIES), _landed(spark, source_dir)
    return {e: _as_text(df, e).unionByName(text_rows(lines.where(F.col("entity") == e), FEEDS[e], load_time)) for e, df in sent.items()}


def _as_text(raw: DataFrame, entity: str) -> DataFrame:
    return raw.select(*FEEDS[entity].columns, F.col("load_ts").cast("timestamp_ntz").alias("load_ts"), "file_name", "row_number", "batch_id")


def weekly_reload_audit(spark: SparkSession, source_dir: str, load_time: dt.datetime = LANDED_AT, root: str | None = None) -> DataFrame:
    """Expected and loaded rows of each feed for every batch, loaded one after another into the same raw tables."""
    audit = reload.reload_all(Workspace(spark, root), _all_rows(spark, source_dir, load_time), read_table(spark, source_dir, "file_manifest"), load_time)
    return audit.select("batch_id", "entity", "expected_rows", "row_count", "status")


def landed_batch_refresh(spark: SparkSession, source_dir: str, load_time: dt.datetime = LANDED_AT, root: str | None = None) -> DataFrame:
    """The placement fact after the landed batch joined the warehouse in `root`, which is built first if it is new.

    Later runs go on from what earlier ones stored; the same batch again changes nothing.
    """
    root = root or f"{shared_folder(spark)}/warehouse-{uuid.uuid4().hex}"
    manifest, lines = read_table(spark, source_dir, "file_manifest"), read_table(spark, source_dir, "landed_lines")
    warehouse = Warehouse(spark, root)
    if warehouse.is_new:
        sent = read_tables(spark, source_dir, ENTITIES)
        warehouse.add({e: _as_text(df, e) for e, df in sent.items()}, manifest, load_time)
        warehouse = Warehouse(spark, root)
    warehouse.add({e: text_rows(lines.where(F.col("entity") == e), FEEDS[e], load_time) for e in ENTITIES}, manifest, load_time)
    return warehouse.fact()


def placement_full_run(
    spark: SparkSession, source_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None
) -> DataFrame:
    """The whole refresh; tables are published, and audits kept, in `root`."""
    from campusflow.plans.refresh import full_run

    return full_run(spark, source_dir, load_time, root)


__all__ = sorted(
    n
    for n, v in list(globals().items())
    if callable(v) and not n.startswith("_") and getattr(v, "__module__", None) == __name__
)
