"""Field rules: CSV splitting, missing-value tokens, lenient numbers and dates."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusflow.functions.parse import lenient_date, lenient_decimal, lenient_double, lenient_int, lenient_timestamp
from campusflow.functions.text import clean_text
from campusflow.plans.feeds import FEEDS
from campusflow.plans.raw import loaded_rows
from campusflow.plans.staging import stage


def _lines(spark, lines):
    rows = [("f/b/x.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_lenient_values(spark):
    vals = ["abc", "NaN", "Infinity", "2026-02-30", "123.4", "8.995", "2025.6", "1e2", "25-08-2025", "0.004", "-2.5", "12d", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(
        "s",
        lenient_int("s").alias("i"),
        lenient_decimal("s", 4, 2).alias("d42"),
        lenient_decimal("s", 6, 2).alias("d62"),
        lenient_double("s").alias("dbl"),
        lenient_date("s").alias("dt"),
    )
    got = {r.s: r for r in df.collect()}
    for bad in ("abc", "NaN", "Infinity", "12d"):
        assert got[bad].i is None and got[bad].d62 is None and got[bad].dbl is None
    assert got["2026-02-30"].dt is None and got["25-08-2025"].dt is None
    assert got["123.4"].d42 is None and got["123.4"].d62 == Decimal("123.40")
    assert got["8.995"].d42 == Decimal("9.00")
    assert got["2025.6"].i == 2026
    assert got["-2.5"].i == -3
    assert got["1e2"].d62 == Decimal("100.00") and got["1e2"].dbl == 100.0
    assert got["0.004"].d62 == Decimal("0.00")


def test_dates_and_times(spark):
    vals = ["2025-01-31", "2025-1-31", "2026", "2025-01-01 10:00:00", "2025-01-01T10:00:00", "2025/01/01 10:00"]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(
        "s", lenient_date("s").alias("d"), lenient_timestamp("s").alias("t")
    )
    got = {r.s: (r.d, r.t) for r in df.collect()}
    assert got["2025-01-31"][0] == dt.date(2025, 1, 31)
    assert got["2025-1-31"] == (None, None)
    assert got["2026"] == (None, None)
    assert got["2025-01-01 10:00:00"][1] == dt.datetime(2025, 1, 1, 10)
    assert got["2025-01-01T10:00:00"][1] == dt.datetime(2025, 1, 1, 10)
    assert got["2025/01/01 10:00"] == (None, None)


def test_clean_text_tokens(spark):
    df = spark.createDataFrame([(" NULL ",), ("\tnull",), ("Null",), ("  ",), (" a b ",)], "s string")
    assert [r.c for r in df.select(clean_text(F.col("s")).alias("c")).collect()] == [None, None, "Null", None, "a b"]


def _sent(spark, entity, rows):
    """Raw rows of a feed from the fields that matter; all others are NULL."""
    names = [*FEEDS[entity].columns, "load_ts", "file_name", "row_number", "batch_id"]
    lineage = {"load_ts": "2025-09-01 00:00:00", "file_name": "f", "row_number": "1", "batch_id": "b"}
    return spark.createDataFrame([tuple((lineage | row).get(n) for n in names) for row in rows], ", ".join(f"`{n}` string" for n in names))


@pytest.mark.parametrize("entity", list(FEEDS))
@pytest.mark.parametrize("rows_of", [stage, loaded_rows])
def test_generated_code_is_small_enough_for_java_to_compile(spark, capsys, entity, rows_of):
    rows_of(_sent(spark, entity, [{}]), FEEDS[entity]).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000  # larger methods are interpreted


def test_fields_lose_spaces_and_tabs_at_both_ends(spark):
    wide = "x" * 100
    sent = [{"city": "\t New\tDelhi \t", "state": " mh"}, {"city": " \t", "state": "NULL "}, {"city": f" {wide}\t"}, {"city": f"{wide}y"}]
    for rows_of, state in ((stage, "MH"), (loaded_rows, "mh")):
        found = rows_of(_sent(spark, "colleges", sent), FEEDS["colleges"]).select("city", "state").collect()
        assert [tuple(r) for r in found] == [("New\tDelhi", state), (None, None), (wide, None)]
