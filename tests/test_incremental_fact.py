"""What replaying batches writes, on made-up rows."""

import datetime as dt

from campusflow.plans.feeds import FEEDS
from campusflow.plans.pipeline import Pipeline
from campusflow.workspace import Workspace

WEEKS = [f"batch_2025090{i}" for i in range(1, 9)]
LINES = 50


def feed(spark, entity, rows):
    """Raw rows (batch, fields by name) of a feed; other fields are NULL."""
    columns = FEEDS[entity].columns
    schema = ", ".join(f"{c} string" for c in columns) + ", load_ts timestamp_ntz, file_name string, row_number long, batch_id string"
    lineage = [(dt.datetime(2025, 9, int(batch[-1])), f"{entity}/{batch}/a.csv.gz", i, batch) for i, (batch, _) in enumerate(rows)]
    return spark.createDataFrame([(*(fields.get(c) for c in columns), *lineage[i]) for i, (_, fields) in enumerate(rows)], schema)


def offer(number, status, day):
    return {
        "offer_id": f"o{number}", "offer_line_id": "1", "offer_date": "2025-08-20", "student_id": "s1", "company_id": "m1",
        "college_id": "c1", "ctc_lpa": "5", "offer_status": status, "updated_at": f"2025-09-0{day} 00:00:00",
    }


class CountingWorkspace(Workspace):
    rows = 0

    def write(self, df, *parts, **options):
        written = super().write(df, *parts, **options)
        if {"offer_id", "load_ts"} <= set(df.columns):
            self.rows += written.count()
        return written


def test_lines_that_no_longer_change_are_not_written_for_each_batch(spark):
    student = {"student_id": "s1", "college_id": "c1", "cgpa": "8", "grad_year": "2026", "updated_at": "2025-08-30 00:00:00"}
    moved = student | {"city": "Elsewhere", "updated_at": "2025-09-04 00:00:00"}
    offers = [(WEEKS[0], offer(n, "OFFERED", 1)) for n in range(LINES)] + [(week, offer(0, "ACCEPTED", i + 2)) for i, week in enumerate(WEEKS[1:])]
    raw = {
        "students": feed(spark, "students", [(WEEKS[0], student), (WEEKS[3], moved)]),
        "colleges": feed(spark, "colleges", [(WEEKS[0], {"college_id": "c1"})]),
        "companies": feed(spark, "companies", [(WEEKS[0], {"company_id": "m1"})]),
        "offers": feed(spark, "offers", offers),
    }
    ws = CountingWorkspace(spark)
    p = Pipeline(spark, raw, ws)
    fact = {r.offer_id: r for r in p.fact_incremental().collect()}
    assert len(fact) == LINES and fact["o0"].offer_status == "ACCEPTED" and fact["o0"].batch_id == WEEKS[-1]
    versions = {r.is_current: r.sk_student for r in p.dim_student().collect()}
    # Before any version begins, the one that is current after the line's batch counts.
    assert fact["o0"].sk_student == versions[True] and fact["o1"].sk_student == versions[False]
    assert ws.rows < 4 * len(offers)  # states, merged lines and the fact; not all lines for each week
