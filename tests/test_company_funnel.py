"""The weekly funnel by company against the fact rebuilt from the batches so far."""

from collections import Counter

import duckdb
import pytest

from campusflow import jobs
from campusflow.oracle import PRELUDE, SQL_DIR, SOURCE_TABLES

FUNNEL = """SELECT f.sk_company, d.company_id, d.company_name, d.industry, d.size_band, d.hiring_city, d.hiring_state, d.status,
  count(*), sum(f.is_accepted)::BIGINT, sum(f.is_joined)::BIGINT FROM fact_t f JOIN dim_company_t d USING (sk_company) GROUP BY ALL"""


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_each_week_equals_the_fact_of_that_week(spark, data_root, dataset):
    folder, expected = str(data_root / dataset), Counter()
    con = duckdb.connect()
    tables = {t: f"read_parquet('{folder}/{t}.parquet')" for t in SOURCE_TABLES}
    weeks = con.sql(" UNION ".join(f"SELECT batch_id FROM {tables[t]}" for t in SOURCE_TABLES[:4])).fetchall()
    for (week,) in weeks:
        for t, rows in tables.items():
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM {rows}" + (f" WHERE batch_id <= '{week}'" if t in SOURCE_TABLES[:4] else ""))
        expected.update((week, *row) for row in con.sql((SQL_DIR / PRELUDE).read_text() + FUNNEL).fetchall())
    found = jobs.offers_weekly_funnel_by_company(spark, folder).collect()
    assert Counter(tuple(r)[:12] for r in found) == expected
    for r in found[:200]:
        assert float(r.acceptance_rate_pct) == pytest.approx(100 * r.accepted_offers / r.total_offers, abs=0.0051)
        assert (r.join_conversion_rate_pct is None) == (r.accepted_offers == 0)
