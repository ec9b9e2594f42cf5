"""Generic operators on small hand-built rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from campusflow.functions.measures import exact_median_2dp, mean_2dp, rate_pct
from campusflow.operators.dedup import latest_by_batch, latest_per_key
from campusflow.operators.facets import facet_filter, facet_values
from campusflow.operators.history import scd2_backfill, scd2_snapshot
from campusflow.operators.rules import expect_relationship, orphans
from campusflow.operators.temporal import resolve_version_key, version_lists, versions_after
from campusflow.operators.upsert import changed_since, high_water_marks, merge_upsert
from campusflow.plans.cleaning import band, outcome_flags, valid_students

T = dt.datetime


def test_latest_per_key_order(spark):
    rows = [
        ("k1", T(2025, 1, 2), T(2025, 1, 5), "f1", 1, "newest"),
        ("k1", T(2025, 1, 1), T(2025, 1, 9), "f2", 1, "older update, later load"),
        ("k2", T(2025, 1, 1), T(2025, 1, 5), "f1", 1, "earlier row"),
        ("k2", T(2025, 1, 1), T(2025, 1, 5), "f1", 2, "later row"),
        ("k3", None, T(2025, 1, 9), "f9", 9, "null update"),
        ("k3", T(2020, 1, 1), T(2025, 1, 1), "f1", 1, "old but dated"),
    ]
    df = spark.createDataFrame(rows, "k string, updated_at timestamp_ntz, load_ts timestamp_ntz, file_name string, row_number int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["updated_at", "load_ts", "file_name", "row_number"]).collect()}
    assert got == {"k1": "newest", "k2": "later row", "k3": "old but dated"}


def test_bands_and_validity(spark):
    grades = [Decimal("0"), Decimal("5.5"), Decimal("7"), Decimal("9.00"), Decimal("10"), Decimal("10.01"), None]
    df = spark.createDataFrame([("s", g) for g in grades], "student_id string, cgpa decimal(4,2)")
    got = [(float(r.cgpa), r.cgpa_band) for r in valid_students(df).orderBy("cgpa").collect()]
    assert got == [(0.0, "6-7 Average"), (5.5, "6-7 Average"), (7.0, "7-8 Good"), (9.0, "9+ Excellent"), (10.0, "9+ Excellent")]
    assert spark.range(1).select(band("id").alias("b")).first().b == "6-7 Average"


def test_outcome_flags(spark):
    df = spark.createDataFrame([("REJECTED", 1), ("JOINED", 0), ("OFFERED", None)], "offer_status string, is_joined int")
    got = [(r.offer_status, r.is_joined, r.is_accepted) for r in outcome_flags(df).collect()]
    assert got == [("REJECTED", 1, 0), ("JOINED", 1, 1), ("OFFERED", 0, 0)]


def _brute_history(rows, batches, as_of, tracked):
    """The Type 2 rules applied literally, batch by batch."""
    history = []
    for b in batches:
        source = {}
        for r in rows:
            if r["batch"] <= b:
                cur = source.get(r["k"])
                key = (r["upd"] is not None, r["upd"] or T.min, r["load"], r["file"], r["rn"])
                if cur is None or key > cur[0]:
                    source[r["k"]] = (key, r)
        for k, (_, r) in source.items():
            open_v = [v for v in history if v["k"] == k and v["valid_to"] is None]
            if not open_v:
                history.append({**{c: r[c] for c in ("k", "t", "u")}, "valid_from": as_of[b], "valid_to": None})
            elif any(open_v[0][c] != r[c] for c in tracked):
                open_v[0]["valid_to"] = as_of[b]
                history.append({**{c: r[c] for c in ("k", "t", "u")}, "valid_from": as_of[b], "valid_to": None})
    return sorted(((v["k"], v["t"], v["u"], v["valid_from"], v["valid_to"]) for v in history), key=repr)


def test_history_backfill_and_steps_follow_the_rules(spark):
    rng = random.Random(7)
    batches = [f"b{i:02d}" for i in range(6)]
    as_of = {b: T(2025, 1, 1) + dt.timedelta(days=7 * i) for i, b in enumerate(batches)}
    rows = []
    for k in range(25):
        for i, b in enumerate(batches):
            for _ in range(rng.choice([0, 0, 1, 2])):
                rows.append(
                    {
                        "k": f"k{k}",
                        "t": rng.choice(["x", "y", None]),
                        "u": rng.choice(["p", "q"]),
                        "upd": rng.choice([None, T(2024, 12, rng.randint(1, 28)), T(2025, 1, rng.randint(1, 28))]),
                        "load": as_of[b],
                        "file": f"f/{b}",
                        "rn": rng.randint(1, 5),
                        "batch": b,
                    }
                )
    # Exact copies keep the tie-break columns distinct per row.
    seen = set()
    rows = [r for r in rows if (r["k"], r["file"], r["rn"]) not in seen and not seen.add((r["k"], r["file"], r["rn"]))]
    expected = _brute_history(rows, batches, as_of, ["t"])
    schema = "k string, t string, u string, upd timestamp_ntz, load timestamp_ntz, file string, rn int, batch string"
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    by = ["upd", "load", "file", "rn"]
    as_of_df = spark.createDataFrame(list(as_of.items()), "batch string, as_of timestamp_ntz")
    back = scd2_backfill(df, ["k"], ["t"], ["k", "t", "u"], by, as_of_df, batch_col="batch")
    got = sorted(((r.k, r.t, r.u, r.valid_from, r.valid_to) for r in back.collect()), key=repr)
    assert got == expected

    history = spark.createDataFrame([], "k string, t string, u string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    state = None
    for b in batches:
        new = df.where(F.col("batch") == b).drop("batch")
        state = latest_per_key(new if state is None else state.unionByName(new), ["k"], by)
        history = scd2_snapshot(history, state, ["k"], ["t"], ["k", "t", "u"], as_of[b])
        history = spark.createDataFrame(history.collect(), history.schema)
        again = scd2_snapshot(history, state, ["k"], ["t"], ["k", "t", "u"], as_of[b])
        assert sorted(again.collect(), key=repr) == sorted(history.collect(), key=repr)
    assert sorted(((r.k, r.t, r.u, r.valid_from, r.valid_to) for r in history.collect()), key=repr) == expected


def test_point_in_time_keys(spark):
    dim = spark.createDataFrame(
        [
            ("s1", "v1", T(2025, 1, 1), T(2025, 1, 10, 8), False, "b1", "b2"),
            ("s1", "v2", T(2025, 1, 10, 8), T(2025, 1, 10, 20), False, "b2", "b3"),
            ("s1", "v3", T(2025, 1, 10, 20), T(9999, 12, 31), True, "b3", None),
        ],
        "student_id string, sk string, eff_start_ts timestamp_ntz, eff_end_ts timestamp_ntz, is_current boolean, opened_in string, closed_in string",
    )
    facts = spark.createDataFrame(
        [("o1", "s1", dt.date(2025, 1, 5)), ("o2", "s1", dt.date(2025, 1, 10)), ("o3", "s1", dt.date(2024, 6, 1)), ("o4", "s1", None)],
        "offer_id string, student_id string, offer_date date",
    )
    facts = facts.union(spark.createDataFrame([("o5", "s9", dt.date(2025, 1, 5)), ("o6", None, None)], facts.schema))
    lists = version_lists(dim, "student_id", "sk")

    def keys(versions):
        return {r.offer_id: r.sk for r in resolve_version_key(facts, versions, "student_id", "offer_date", "sk").collect()}

    assert keys(lists) == {"o1": "v1", "o2": "v3", "o3": "v3", "o4": "v3", "o5": None, "o6": None}
    # After the second batch, its version was the current one and had no end.
    assert keys(versions_after(lists, "b2")) == {"o1": "v1", "o2": "v2", "o3": "v2", "o4": "v2", "o5": None, "o6": None}
    assert set(keys(versions_after(lists, "b0")).values()) == {None}


def test_rows_of_a_frequent_key_are_split(spark, scratch):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    dim = spark.range(200).selectExpr(
        "concat('s', id) AS student_id", "concat('v', id) AS sk", "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS eff_start_ts",
        "TIMESTAMP_NTZ '9999-12-31 00:00:00' AS eff_end_ts", "true AS is_current",
    )
    version_lists(dim, "student_id", "sk").write.parquet(f"{scratch}/lists")
    facts = spark.range(0, 200_000, 1, 8).selectExpr(
        "uuid() AS offer_id", "if(id % 3 > 0, 's0', concat('s', id % 200)) AS student_id", "DATE '2025-02-01' AS offer_date"
    )
    old = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = resolve_version_key(facts, spark.read.parquet(f"{scratch}/lists"), "student_id", "offer_date", "sk")
        assert all(r.sk == "v" + r.student_id[1:] for r in found.collect())
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_latest_rows_are_dealt_by_key_before_they_are_sorted(spark):
    df = spark.range(20).selectExpr("id % 3 AS k", "id % 2 AS since", "id AS n")
    for latest in (latest_per_key(df, ["k"], ["n"]), latest_by_batch(df, ["k"], ["n"], "since", "until")):
        plan = latest._jdf.queryExecution().executedPlan().toString()
        above, *below = plan.split("Exchange hashpartitioning")
        assert "Sort" in above and len(below) == 1  # the rows move once
        assert "Sort" not in below[0]


def test_latest_by_batch_equals_ranking_at_each_batch(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.choice([None, 1, 2, 3, 4]), n, f"b{rng.randint(0, 4)}") for n in range(60)]
    df = spark.createDataFrame(rows, "k string, upd int, n int, since string")
    spans = latest_by_batch(df, ["k"], ["upd", "n"], "since", "until").collect()
    for batch in ("b0", "b1", "b2", "b3", "b4"):
        best = {}
        for k, upd, n, since in rows:
            if since <= batch:
                best[k] = max(best.get(k, (-1, -1)), (upd or 0, n))
        got = {r.k: (r.upd or 0, r.n) for r in spans if r.since <= batch and (r.until is None or r.until > batch)}
        assert got == best


def test_upsert_marks(spark):
    target = spark.createDataFrame(
        [("a", 1, T(2025, 1, 5), T(2025, 1, 6)), ("b", 1, T(2025, 1, 5), T(2025, 1, 6))],
        "id string, v int, updated_at timestamp_ntz, load_ts timestamp_ntz",
    )
    changes = spark.createDataFrame(
        [
            ("a", 2, T(2025, 1, 1), T(2025, 1, 9)),
            ("b", 2, T(2025, 1, 5), T(2025, 1, 6)),
            ("c", 3, T(2025, 1, 7), T(2025, 1, 6)),
        ],
        target.schema,
    )
    marks = high_water_marks(target, ["updated_at", "load_ts"])
    picked = changed_since(changes, marks)
    assert sorted(r.id for r in picked.collect()) == ["a", "c"]
    merged = merge_upsert(target, picked, ["id"])
    assert sorted((r.id, r.v) for r in merged.collect()) == [("a", 2), ("b", 1), ("c", 3)]
    assert changed_since(changes, {"updated_at": None, "load_ts": None}).count() == 3


def test_measures_are_exact(spark):
    # Half-cent means and medians in groups large enough to break double rounding.
    vals = [Decimal("1.00"), Decimal("1.01")]
    df = spark.createDataFrame([(v,) for v in vals], "x decimal(6,2)")
    r = df.agg(mean_2dp("x").alias("m"), exact_median_2dp("x").alias("med")).first()
    assert r.m == Decimal("1.01") and r.med == Decimal("1.01")
    big = [Decimal("0.01")] * 15001 + [Decimal("0.02")] * 4999
    df = spark.createDataFrame([(v,) for v in big], "x decimal(6,2)")
    s = sum(big)
    expected = (s / len(big)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert df.agg(mean_2dp("x").alias("m")).first().m == expected
    counts = spark.createDataFrame([(1, 0), (2, 1), (1, 3)], "n long, d long")
    got = [r.p for r in counts.select(rate_pct("n", "d").alias("p")).collect()]
    assert got == [None, Decimal("200.00"), Decimal("33.33")]
    n, d = 12345678, 37037037
    row = spark.createDataFrame([(n, d)], "n long, d long").select(rate_pct("n", "d").alias("p")).first()
    assert row.p == (Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def test_relationship_and_orphans(spark):
    child = spark.createDataFrame([("o1", "p1"), ("o2", None), ("o3", "p9")], "id string, pk string")
    parent = spark.createDataFrame([("p1",)], "pk string")
    assert sorted(r.id for r in orphans(child, "pk", parent, "pk", ["id"]).collect()) == ["o2", "o3"]
    assert [r.id for r in expect_relationship(child, "pk", parent, "pk", ["id"]).collect()] == ["o3"]


def test_facets(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y"), (None, "x"), ("a", None)], "f1 string, f2 string")
    assert facet_filter(df, {"f1": ["a"], "f2": []}).count() == 2
    assert facet_filter(df, {"f1": ["a", "b"], "f2": ["x"]}).count() == 1
    assert facet_filter(df, {}).count() == 4
    assert [(r.facet, r.value) for r in facet_values(df, ["f1", "f2"]).collect()] == [("f1", "a"), ("f1", "b"), ("f2", "x"), ("f2", "y")]


def test_a_mean_just_under_half_a_cent_rounds_down(spark):
    paid = spark.range(10_000_001).selectExpr("CAST(CASE WHEN id < 5000000 THEN 0.01 ELSE 0.00 END AS decimal(10,2)) AS pay")
    assert paid.select(mean_2dp("pay").alias("mean")).first()["mean"] == Decimal("0.00")


def test_orphans_of_a_key_that_many_rows_share_are_split(spark):
    """A third of the rows name one parent; the join must be able to deal them to several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(300_000).repartition(8).selectExpr("id", "IF(id % 3 = 0, 0, id) AS parent", "CAST(id AS string) AS name")
        out = orphans(rows, "parent", spark.range(0, 300_000, 2).selectExpr("id AS key"), "key", ["id", "name"])
        assert out.where("name IS NOT NULL").toPandas().shape[0] == 100_000
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
