"""Offers are matched with their parents by hashing, as students grow with them."""

from campusflow.plans.cleaning import require_parents


def test_a_task_holds_its_share_of_the_students(spark, scratch):
    rows = spark.createDataFrame([("s1", "c1", "m1"), ("s2", "c1", "m1")], "student_id string, college_id string, company_id string")
    rows.write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    found = require_parents(stored, stored.where("student_id = 's1'"), stored, stored)
    assert [r.student_id for r in found.collect()] == ["s1"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [student_id" in plan
