"""The refresh: every layer of the recruitment star built once per run.

Layers that later steps read more than once (cleaned tables, histories,
dimensions, the fact) are written to the run's workspace and read back;
views and reports stay lazy plans over them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.dedup import latest_by_batch, sorting_tasks
from campusflow.operators.temporal import version_lists
from campusflow.operators.upsert import changed_since, high_water_marks, merge_upsert
from campusflow.plans import cleaning, dimensions, governance, history, marts, quality, reports, trends
from campusflow.plans.cleaning import LATEST_BY
from campusflow.plans.fact import FACT_KEY, fact_rows
from campusflow.plans.feeds import FEEDS
from campusflow.plans.raw import loaded_rows
from campusflow.plans.schema_tests import run_column_tests
from campusflow.plans.staging import stage
from campusflow.sources.tables import read_tables
from campusflow.workspace import Workspace

ENTITIES = ("students", "colleges", "companies", "offers")

# From this many sent rows on, a parent table is too large to send to every task.
MANY_PARENTS = 200_000


class Pipeline:
    """Builds the layers of one refresh from the four raw feed tables."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], workspace: Workspace | None = None):
        self.spark = spark
        self.raw = raw
        self.ws = workspace or Workspace(spark)
        self._memo: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def source(self, entity: str) -> DataFrame:
        """A raw feed table."""
        return self.raw[entity]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, workspace: Workspace | None = None) -> "Pipeline":
        return cls(spark, read_tables(spark, folder, ENTITIES), workspace)

    def _once(self, name: str, build, write: bool = True) -> DataFrame:
        if name not in self._memo:
            df = build()
            self._memo[name] = self.ws.write(df, name) if write else df
        return self._memo[name]

    def _tasks(self, entity: str) -> int | None:
        return sorting_tasks(self.spark, self._sent(entity))

    def _sent(self, entity: str) -> int:
        """The number of rows of a raw feed table."""
        if entity not in self._counts:
            self._counts[entity] = self.source(entity).count()
        return self._counts[entity]

    def _parents(self, entity: str, rows: DataFrame) -> DataFrame:
        """Rows about students or companies, to be joined by offers: if they are many,
        each task hashes a share of them, and the wide offer rows needn't be sorted."""
        return cleaning.hashed_in_shares(rows) if self._sent(entity) >= MANY_PARENTS else rows

    # staging and cleaning
    def staged(self, entity: str) -> DataFrame:
        """Typed rows of a feed (a lazy projection of the raw table)."""
        return stage(self.source(entity), FEEDS[entity])

    def loaded(self, entity: str) -> DataFrame:
        """Rows of a feed as the checks read them."""
        return self._memo.get(f"loaded_{entity}") or loaded_rows(self.source(entity), FEEDS[entity])

    def clean_students(self) -> DataFrame:
        return self._once("clean_students", lambda: cleaning.clean_students(self.staged("students"), self._tasks("students")))

    def clean_colleges(self) -> DataFrame:
        return self._once("clean_colleges", lambda: cleaning.clean_colleges(self.staged("colleges")))

    def clean_companies(self) -> DataFrame:
        return self._once("clean_companies", lambda: cleaning.clean_companies(self.staged("companies")))

    def clean_offers(self) -> DataFrame:
        return self._once(
            "clean_offers",
            lambda: cleaning.clean_offers(
                self.staged("offers"),
                self.clean_students(),
                self.clean_colleges(),
                self._parents("companies", self.clean_companies()),
                self._tasks("offers"),
            ),
        )

    # history and dimensions
    def history(self, entity: str) -> DataFrame:
        """Backfilled history with the batches that opened and closed versions
        (a projection of the written version table)."""
        versions = self._versions(entity)
        from campusflow.plans.cleaning import COMPANY_COLUMNS, STUDENT_COLUMNS

        columns = STUDENT_COLUMNS if entity == "students" else COMPANY_COLUMNS
        return versions.select(*columns, "valid_from", "valid_to", "opened_in", "closed_in")

    def _versions(self, entity: str) -> DataFrame:
        """History and dimension attributes in one written table per entity."""
        def build():
            hist = history.backfill(entity, self.staged(entity), self.source(entity), self._tasks(entity))
            build_dim = dimensions.dim_student if entity == "students" else dimensions.dim_company
            keep = [c for c in hist.columns if c not in build_dim(hist).columns]
            return build_dim(hist, extra=tuple(keep))

        return self._once(f"{entity}_versions", build)

    def replayed_history(self, entity: str) -> DataFrame:
        """History advanced one persisted batch at a time."""
        return self._once(
            f"{entity}_history_replayed",
            lambda: history.replay(self.ws, entity, self.staged(entity), self.source(entity)),
            write=False,
        )

    def dim_student(self, extra=()) -> DataFrame:
        return self._versions("students").select(*dimensions.DIM_STUDENT_COLUMNS, *extra)

    def dim_company(self, extra=()) -> DataFrame:
        return self._versions("companies").select(*dimensions.DIM_COMPANY_COLUMNS, *extra)

    def version_lists(self, entity: str) -> DataFrame:
        """Each student's or company's versions in one row, for point-in-time lookups."""
        key, sk = ("student_id", "sk_student") if entity == "students" else ("company_id", "sk_company")
        return self._once(f"{entity}_version_lists", lambda: version_lists(self._versions(entity), key, sk))

    def dim_college(self) -> DataFrame:
        return dimensions.dim_college(self.clean_colleges())

    def dim_date(self) -> DataFrame:
        return self._once("dim_date", lambda: dimensions.dim_date(self.spark), write=False)

    # fact
    def fact(self) -> DataFrame:
        return self._once(
            "fact_placement",
            lambda: fact_rows(self.clean_offers(), *self._lookups(), self.dim_college()),
        )

    def _lookups(self) -> list[DataFrame]:
        return [self._parents(e, self.version_lists(e)) for e in ("students", "companies")]

    def fact_incremental(self) -> DataFrame:
        """The fact maintained batch by batch with high-water marks and upserts."""
        return self._once("fact_placement_incremental", self._replay_fact, write=False)

    def first_valid_batches(self) -> dict[str, DataFrame]:
        """Per parent key, the batch of its first valid row: it is a parent from then on."""
        firsts = {}
        for entity, valid, key in (
            ("students", cleaning.valid_students, "student_id"),
            ("colleges", cleaning.valid_colleges, "college_id"),
            ("companies", cleaning.valid_companies, "company_id"),
        ):
            firsts[key] = valid(self.staged(entity)).groupBy(key).agg(F.min("batch_id").alias(f"_first_{key}"))
        return firsts

    def offer_states(self) -> DataFrame:
        """Every cleaned offer line as it stood from batch `_from` until batch `_until`."""
        def build():
            offers = cleaning.valid_offers(self.staged("offers"))
            firsts = self._first_batches()
            for key, first in firsts.items():
                offers = offers.join(cleaning.hashed_in_shares(first) if key == "student_id" else first, key)
            eligible = offers.withColumn("_from", F.greatest("batch_id", *[f"_first_{k}" for k in firsts]))
            states = cleaning.outcome_flags(latest_by_batch(eligible, FACT_KEY, LATEST_BY, "_from", "_until", self._tasks("offers")))
            return states.select(*cleaning.OFFER_COLUMNS, "load_ts", "batch_id", "_from", "_until")

        return self._once("offer_states", build)

    def last_offer_states(self) -> DataFrame:
        """The rows of the cleaned offers, taken from the states of their lines."""
        return self.offer_states().where("_until IS NULL")

    def _first_batches(self) -> dict[str, DataFrame]:
        return {key: self._once(f"first_{key}", lambda first=first: first) for key, first in self.first_valid_batches().items()}

    def batches(self) -> list[str]:
        """All weekly batches of the four feeds in order."""
        return sorted({r["batch_id"] for e in ENTITIES for r in self.raw[e].select("batch_id").distinct().collect()})

    def company_funnel(self) -> DataFrame:
        return trends.company_funnel(self.offer_states(), self.version_lists("companies"), self.dim_company(), self.batches())

    def _replay_fact(self) -> DataFrame:
        """Replay the batches on the cleaned offer lines, then look up the keys of the merged ones once.

        A line whose last state has been merged can't change any more, so each batch
        merges into the other lines only and the rest is never written again.
        """
        states = self.offer_states()
        final, open_ = states.where("false").withColumn("_merged", F.lit("")), None
        for batch in self.batches():
            current = states.where((F.col("_from") <= batch) & (F.col("_until").isNull() | (F.col("_until") > batch)))
            marks = high_water_marks(final.unionByName(open_), ["updated_at", "load_ts"]) if open_ is not None else {}
            changes = changed_since(current, marks).withColumn("_merged", F.lit(batch))
            merged = self.ws.write(changes if open_ is None else merge_upsert(open_, changes, FACT_KEY), "merged_lines", batch)
            final, open_ = final.unionByName(merged.where("_until IS NULL")), merged.where("_until IS NOT NULL")
        lines = final if open_ is None else final.unionByName(open_)
        rows = fact_rows(lines, *self._lookups(), self.dim_college(), after="_merged")
        return self.ws.write(rows, "fact_incremental")

    # views
    def offer_explorer(self, role: str | None = None) -> DataFrame:
        students, companies, colleges = self.dim_student(), self.dim_company(), self.dim_college()
        if role is not None:
            companies = governance.visible_companies(companies, role)
            colleges = governance.visible_colleges(colleges, role)
        students, companies = self._parents("students", students), self._parents("companies", companies)
        return marts.offer_explorer(self.fact(), students, companies, colleges, self.dim_date())

    def executive_summary(self) -> DataFrame:
        return marts.executive_summary(self.fact())

    def college_performance(self) -> DataFrame:
        return marts.college_performance(self.fact(), self.dim_college(), self._parents("students", self.dim_student()))

    def company_insights(self) -> DataFrame:
        return marts.company_insights(self.fact(), self._parents("companies", self.dim_company()))

    def filtered_offers(self, selections=None) -> DataFrame:
        return reports.filtered_offers(self.offer_explorer(), selections)

    # quality
    def quality_check(self, name: str) -> DataFrame:
        """One check; only the tables that it reads are built."""
        star = {
            "fact": self.fact,
            "dim_student": lambda: self._parents("students", self.dim_student()),
            "dim_company": lambda: self._parents("companies", self.dim_company()),
            "dim_college": self.dim_college,
            "dim_date": self.dim_date,
        }
        check, tables = quality.READS[name]
        return check(*(self.loaded(t) if t in ENTITIES else star[t]() for t in tables))

    def quality_rejects(self) -> dict[str, DataFrame]:
        """All checks over feeds that are parsed and written once for all of them."""
        for e in ENTITIES:
            self._once(f"loaded_{e}", lambda e=e: loaded_rows(self.source(e), FEEDS[e]))
        return self.quality_checks()

    def quality_checks(self, names: Iterable[str] = tuple(quality.READS)) -> dict[str, DataFrame]:
        return {name: self.quality_check(name) for name in names}

    def quality_audit(self, batch_id: str, run_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
        """Run the fourteen checks: append every violation to the rejects table
        in one bulk write and one row to the load audit. Returns the per-check
        summary and the audit row."""
        run_id = uuid.uuid4().hex
        rejects = quality.reject_rows(self.quality_rejects(), batch_id, run_time, run_id)
        written = self.ws.append(rejects, "rejects").where(F.col("run_id") == run_id)
        summary = self.ws.write(quality.check_summary(self.spark, written), "quality_summary", f"run_id={run_id}")
        audit = quality.audit_row(self.spark, summary, batch_id, run_time)
        self.ws.append(audit, "load_audit")
        return summary, audit

    def column_tests(self, written: dict[str, DataFrame] | None = None) -> DataFrame:
        """The declared column tests; tables in `written` are read, not derived again."""
        tables = {f"stage_{e}": self.staged(e) for e in ENTITIES}
        tables.update(
            clean_students=self.clean_students(),
            clean_colleges=self.clean_colleges(),
            clean_companies=self.clean_companies(),
            clean_offers=self.clean_offers(),
            dim_student=self.dim_student(),
            dim_company=self.dim_company(),
            dim_college=self.dim_college(),
            dim_date=self.dim_date(),
            fact_placement=self.fact(),
            executive_summary=self.executive_summary(),
            college_performance=self.college_performance(),
            company_insights=self.company_insights(),
            offer_explorer=self.offer_explorer(),
        )
        return run_column_tests(self.spark, tables | {name: df for name, df in (written or {}).items() if name in tables})

