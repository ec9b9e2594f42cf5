"""The pipeline on hand-built feeds and on the smallest source tables."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from campusflow import jobs
from campusflow.plans import dimensions, governance, reports
from campusflow.plans.feeds import FEEDS, LINEAGE_COLUMNS
from campusflow.plans.history import public_history
from campusflow.plans.pipeline import Pipeline
from campusflow.streaming import ingest_new_files, read_raw
from campusflow.workspace import Workspace

T = dt.datetime


def _raw(spark, entity, rows):
    """Raw feed rows from dicts of text fields plus batch number and row number."""
    feed = FEEDS[entity]
    out = []
    for r in rows:
        b = r["batch"]
        batch_id = f"batch_202509{b:02d}"
        out.append(
            tuple(r.get(c) for c in feed.columns)
            + (T(2025, 9, b, 1, 30), f"{entity}/{batch_id}/{entity}_00000.csv.gz", r.get("rn", 1), batch_id)
        )
    schema = ", ".join(f"{c} string" for c in feed.columns) + ", load_ts timestamp_ntz, file_name string, row_number bigint, batch_id string"
    return spark.createDataFrame(out, schema)


def _scenario(spark):
    students = [
        {"batch": 1, "student_id": "ST1", "cgpa": "8.1", "branch": "CSE", "college_id": "CL1", "grad_year": "2026", "updated_at": "2025-08-30 10:00:00"},
        {"batch": 2, "student_id": "ST1", "cgpa": "8.2", "branch": "IT", "college_id": "CL1", "grad_year": "2026", "updated_at": "2025-09-01 10:00:00"},
        {"batch": 2, "rn": 2, "student_id": "ST2", "cgpa": "7.0", "branch": "ECE", "college_id": "CL1", "grad_year": "2025", "updated_at": "2025-09-01 10:00:00"},
        {"batch": 3, "student_id": "ST3", "cgpa": "11", "branch": "ECE", "college_id": "CL1", "grad_year": "2025", "updated_at": "2025-09-10 10:00:00"},
    ]
    colleges = [
        {"batch": 1, "college_id": "CL1", "college_name": "First College", "tier": "Tier-1", "status": "ACTIVE"},
        {"batch": 1, "rn": 2, "college_id": "CL2", "college_name": "Closed College", "status": "INACTIVE"},
    ]
    companies = [
        {"batch": 1, "company_id": "CO1", "company_name": "Acme", "status": "ACTIVE", "updated_at": "2025-08-01 00:00:00"},
        {"batch": 3, "company_id": "CO1", "company_name": "Acme", "status": "INACTIVE", "updated_at": "2025-09-14 00:00:00"},
    ]

    def offer(batch, oid, sid, status, upd, rn=1, ctc="10.5", college="CL1"):
        return {"batch": batch, "rn": rn, "offer_id": oid, "offer_line_id": "1", "offer_date": "2025-09-02", "student_id": sid,
                "company_id": "CO1", "college_id": college, "ctc_lpa": ctc, "offer_status": status, "is_joined": "0",
                "updated_at": upd, "offer_level": "FTE", "job_city": "Pune"}

    offers = [
        offer(1, "OF1", "ST1", "OFFERED", "2025-08-31 00:00:00"),
        offer(1, "OF2", "ST2", "OFFERED", "2025-08-31 00:00:00", rn=2),
        offer(2, "OF1", "ST1", "ACCEPTED", "2025-09-01 12:00:00"),
        offer(3, "OF1", "ST1", "JOINED", "2025-09-02 12:00:00"),
        offer(3, "OF3", "ST3", "OFFERED", "2025-09-12 00:00:00", rn=2),
        offer(3, "OF4", "ST1", "PENDING", "2025-09-12 00:00:00", rn=3),
    ]
    raw = {
        "students": _raw(spark, "students", students),
        "colleges": _raw(spark, "colleges", colleges),
        "companies": _raw(spark, "companies", offers and companies),
        "offers": _raw(spark, "offers", offers),
    }
    return Pipeline(spark, raw)


def test_hand_built_refresh(spark):
    p = _scenario(spark)
    # ST3's grade is out of range, OF4's status unknown; OF2's student only
    # becomes valid in batch 2, after its offer line was loaded.
    fact = {r.offer_id: r for r in p.fact().collect()}
    assert set(fact) == {"OF1", "OF2"}
    assert fact["OF1"].offer_status == "JOINED" and fact["OF1"].is_joined == 1 and fact["OF1"].is_accepted == 1
    hist = public_history(p.history("students"), "students").orderBy("valid_from").collect()
    assert [(h.student_id, h.branch, h.valid_to is None) for h in hist if h.student_id == "ST1"] == [
        ("ST1", "CSE", False),
        ("ST1", "IT", True),
    ]
    # Offers dated 2025-09-02: the IT version opened with batch 2's load that day owns the whole day.
    it_version = [h for h in p.dim_student().collect() if h.student_id == "ST1" and h.branch == "IT"][0]
    assert fact["OF1"].sk_student == it_version.sk_student
    # The company turned inactive with batch 3 (2025-09-03): the offer keeps the active version.
    active = [c for c in p.dim_company().collect() if c.status == "ACTIVE"][0]
    assert fact["OF1"].sk_company == active.sk_company

    inc = {r.offer_id: r for r in p.fact_incremental().collect()}
    # OF2 never passes the high-water marks: its row is older than the marks
    # by the time its student becomes valid.
    assert set(inc) == {"OF1"}
    assert inc["OF1"].offer_status == "JOINED"

    missed = jobs.fact_placement_missed_lines(None, None, pipeline=p).collect()
    assert [(m.offer_id, m.batch_id, m.student_first_batch) for m in missed] == [("OF2", "batch_20250901", "batch_20250902")]

    funnel = [(r.batch_id, r.offer_lines, r.accepted_lines, r.joined_lines) for r in jobs.offers_weekly_funnel(None, None, pipeline=p).collect()]
    assert funnel == [("batch_20250901", 2, 0, 0), ("batch_20250902", 2, 1, 0), ("batch_20250903", 3, 1, 1)]

    stepped = sorted(public_history(p.replayed_history("students"), "students").collect(), key=repr)
    assert stepped == sorted(public_history(p.history("students"), "students").collect(), key=repr)


def test_roles(spark):
    p = _scenario(spark)
    cols = p.dim_college()
    assert governance.visible_colleges(cols, "ROLE_ANALYST").count() == 1
    assert governance.visible_colleges(cols, "ROLE_ETL").count() == 2
    assert governance.visible_colleges(cols, "ACCOUNTADMIN").count() == 1
    comps = p.dim_company()
    assert governance.visible_companies(comps, "ROLE_ANALYST").count() == 1
    assert governance.visible_companies(comps, "ACCOUNTADMIN").count() == 2
    masked = governance.masked_students(p.raw["students"], "ROLE_ANALYST").collect()
    assert {r.first_name for r in masked} == {"***MASKED***"} and {r.dob for r in masked} == {"****-**-**"}
    plain = governance.masked_students(p.raw["students"], "ROLE_ETL").collect()
    assert {r.first_name for r in plain} == {None}


def test_calendar(spark):
    cal = dimensions.dim_date(spark)
    assert cal.count() == 3653
    d = cal.where(F.col("date_value") == F.lit("2021-01-03").cast("date")).first()
    assert (d.sk_date, d.week_of_year, d.day_of_week, d.is_weekend, d.month_name) == (20210103, 53, "Sun", True, "Jan")
    assert cal.agg(F.max("date_value")).first()[0] == dt.date(2029, 12, 31)


def test_top_k_tie_decided_by_name(spark):
    rows = [(f"C{i}", "Pune", 10) for i in range(9)]
    df = spark.createDataFrame(rows, "company_name string, job_city string, ctc int").withColumn(
        "ctc_lpa", F.col("ctc").cast("decimal(6,2)")
    )
    top = [r.company_name for r in reports.top_recruiters(df).collect()]
    assert top == [f"C{i}" for i in range(7)]


def test_stream_takes_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    raw, checkpoint = os.path.join(scratch, "raw"), os.path.join(scratch, "checkpoint")
    header = ",".join(c.upper() for c in FEEDS["colleges"].columns)

    def land(name, rows):
        folder = os.path.join(landing, "colleges", "batch_20251110")
        os.makedirs(folder, exist_ok=True)
        with gzip.open(os.path.join(folder, name), "wt") as fh:
            fh.write("\n".join([header, *rows]) + "\n")

    land("colleges_00000.csv.gz", ['CL1,"Name, with comma",Pune,mh,India,Public,Tier-1,Engineering,1999-01-01,active', "CL1,Copy"])
    assert ingest_new_files(spark, landing, raw, checkpoint, T(2025, 11, 10, 6)) >= 1
    first = read_raw(spark, raw, "colleges").collect()
    assert sorted((r.college_id, r.college_name, r.row_number) for r in first) == [("CL1", "Copy", 2), ("CL1", "Name, with comma", 1)]
    assert ingest_new_files(spark, landing, raw, checkpoint, T(2025, 11, 10, 7)) == 0
    land("colleges_00001.csv.gz", ["CL2,Second"])
    ingest_new_files(spark, landing, raw, checkpoint, T(2025, 11, 10, 8))
    after = read_raw(spark, raw, "colleges").collect()
    assert len(after) == 3
    assert {r.load_ts for r in after if r.college_id == "CL2"} == {T(2025, 11, 10, 8)}
    assert {r.load_ts for r in after if r.college_id == "CL1"} == {T(2025, 11, 10, 6)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, data_root):
    p = Pipeline.from_folder(spark, str(data_root / "sf0.001"))
    for df in (p.offer_explorer(), p.college_performance(), p.company_insights(), p.executive_summary(), p.quality_checks()["dq_star_integrity"]):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan
    staged = _plan(p.staged("offers"))
    assert "PushedFilters" in p.staged("offers")._jdf.queryExecution().executedPlan().toString() or "Filter" in staged


def test_history_replay_matches_backfill_on_source_tables(spark, data_root):
    p = Pipeline.from_folder(spark, str(data_root / "sf0.001"))
    for entity in ("students", "companies"):
        a = public_history(p.history(entity), entity)
        b = public_history(p.replayed_history(entity), entity)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        open_versions = a.where("valid_to is null").groupBy(FEEDS[entity].key[0]).count()
        assert open_versions.where("count > 1").count() == 0


def test_incremental_fact_rerun_changes_nothing(spark, data_root):
    p = Pipeline.from_folder(spark, str(data_root / "sf0.001"))
    inc = p.fact_incremental()
    assert inc.groupBy("offer_id", "offer_line_id").count().where("count > 1").count() == 0
    assert inc.join(p.clean_offers(), ["offer_id", "offer_line_id"], "left_anti").count() == 0
    assert inc.where(F.col("sk_student").isNull() | F.col("sk_company").isNull() | F.col("sk_college").isNull()).count() == 0


def test_column_tests_read_written_tables(spark, data_root):
    p = Pipeline.from_folder(spark, str(data_root / "sf0.001"))
    explorer = p.offer_explorer().limit(3).withColumn("student_id", F.lit(None).cast("string"))
    found = {(r.table_name, r.column_name, r.test): r.failures for r in p.column_tests({"offer_explorer": explorer}).collect()}
    assert [n for (table, column, _), n in found.items() if (table, column) == ("offer_explorer", "student_id")] == [3]


def test_column_tests_catalogue(spark, data_root):
    out = jobs.schema_tests_run(spark, str(data_root / "sf0.001")).collect()
    assert len(out) == 76
    by = {(r.table_name, r.column_name, r.test): r.failures for r in out}
    assert by[("fact_placement", "sk_fact_placement", "unique")] == 0
    assert by[("dim_student", "sk_student", "unique")] == 0
    assert by[("stage_offers", "offer_status", "accepted_values")] > 0


def test_a_raw_check_builds_no_other_table(spark, data_root):
    p = Pipeline.from_folder(spark, str(data_root / "sf0.001"))
    grades = p.quality_check("dq_cgpa_range")
    assert p._memo == {} and all("/students.parquet" in f for f in grades.inputFiles())


def test_runs_on_one_root_replace_tables_and_add_audit_rows(spark, data_root, scratch):
    source = str(data_root / "sf0.001")
    for hour in (6, 7):
        jobs.batch_ingest_landed_files(spark, source, T(2025, 11, 10, hour), root=scratch)
        jobs.quality_audit_run(spark, source, "b1", T(2025, 11, 10, hour), root=scratch)
    lasting = Workspace(spark, scratch)
    offers = lasting.table("raw_offers")
    assert {r.load_ts for r in offers.select("load_ts").distinct().collect()} == {T(2025, 11, 10, 7)}
    audits = spark.read.parquet(f"{scratch}/load_audit").groupBy("entity", "file_name").count()
    assert {r["count"] for r in audits.collect()} == {2}
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.select("run_id").distinct().count() == 2
    assert rejects.select("reject_key").distinct().count() == rejects.count()
    with pytest.raises(LookupError):
        lasting.table("unknown")


def test_a_refresh_reports_tables_that_read_back(spark, data_root, scratch):
    source = str(data_root / "sf0.001")
    produced = {r.table_name: r for r in jobs.placement_full_run(spark, source, root=scratch).collect()}
    for r in produced.values():
        assert spark.read.parquet(r.location).count() == r.rows
    assert produced["fact_placement"].rows == produced["clean_offers"].rows == Workspace(spark, scratch).table("fact_placement").count()
