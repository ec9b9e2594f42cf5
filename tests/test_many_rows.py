"""What one task sorts or holds doesn't grow with the tables."""

from campusflow.operators import dedup
from campusflow.operators.dedup import latest_per_key, sorting_tasks
from campusflow.plans import pipeline
from campusflow.plans.pipeline import Pipeline


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_rows_are_dealt_to_more_tasks(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorting_tasks(spark, 0) is None and sorting_tasks(spark, usual * dedup.ROWS_PER_TASK) is None
    assert sorting_tasks(spark, 1 + 40 * dedup.ROWS_PER_TASK) == 41
    latest = latest_per_key(spark.range(20).selectExpr("id % 3 AS k", "id AS n"), ["k"], ["n"], tasks=41)
    assert plan_of(latest).count("Exchange hashpartitioning") == 1 and latest.rdd.getNumPartitions() == 41
    assert sorted(map(tuple, latest.collect())) == [(0, 18), (1, 19), (2, 17)]


def test_offers_are_not_sorted_to_join_many_parents(spark, data_root, monkeypatch):
    few = Pipeline.from_folder(spark, str(data_root / "sf0.001"))
    usual = few.offer_explorer()
    monkeypatch.setattr(pipeline, "MANY_PARENTS", 1)
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 500)
    many = Pipeline.from_folder(spark, str(data_root / "sf0.001"))
    found = many.offer_explorer()
    assert plan_of(found).count("ShuffledHashJoin [sk_") == 2 and "SortMergeJoin" not in plan_of(found)
    assert sorted(map(str, found.collect())) == sorted(map(str, usual.collect()))
