"""Compare a Spark result with DuckDB's result of the SQL stating what a query returns."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from campusflow.oracle import SOURCE_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, (int, decimal.Decimal)):
        f = float(v)
        return round(f, 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def compare(spark_df, con, sql, ignore=()):
    """(ok, message): equal as multisets over the Spark columns (minus `ignore`)."""
    columns = [c for c in spark_df.columns if c not in ignore]
    duck_cols = con.sql(sql).columns
    missing = [c for c in columns if c not in duck_cols]
    if missing:
        return False, f"columns missing from SQL result: {missing}"
    a = Counter(rows_of_spark(spark_df, columns))
    b = Counter(rows_of_duck(con, sql, columns))
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark: {only_a}; only in sql: {only_b}; columns {columns}"
    )
