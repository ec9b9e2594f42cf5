"""Type 2 history of students and companies, replaying the weekly batches.

The source at batch b is the cleaned table over staged rows of batches <= b,
and each batch's snapshot time is the latest load time of the entity's rows
in that batch. ``backfill`` replays all batches in one pass; ``replay``
advances a persisted history one batch at a time, as the weekly refresh does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.dedup import latest_per_key
from campusflow.operators.history import scd2_backfill, scd2_snapshot
from campusflow.plans.cleaning import (
    COMPANY_COLUMNS,
    LATEST_BY,
    STUDENT_COLUMNS,
    fill_defaults,
    COMPANY_DEFAULTS,
    valid_companies,
    valid_students,
)
from campusflow.plans.feeds import COMPANIES, STUDENTS, Feed
from campusflow.workspace import Workspace


def batch_as_of(raw: DataFrame) -> DataFrame:
    """(batch_id, as_of): the latest load time of each batch's rows."""
    return raw.groupBy("batch_id").agg(F.max(F.col("load_ts").cast("timestamp_ntz")).alias("as_of"))


def _candidates(entity: str, staged: DataFrame) -> tuple[Feed, DataFrame, list[str]]:
    if entity == "students":
        return STUDENTS, valid_students(staged), STUDENT_COLUMNS
    if entity == "companies":
        # Defaults are per row, so filling them before the latest row is chosen
        # gives the same rows as the cleaned table.
        return COMPANIES, fill_defaults(valid_companies(staged), COMPANY_DEFAULTS), COMPANY_COLUMNS
    raise ValueError(f"no history is kept for {entity}")


def backfill(entity: str, staged: DataFrame, raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """History after every batch, with the batches that opened and closed
    each version (opened_in, closed_in)."""
    feed, rows, columns = _candidates(entity, staged)
    return scd2_backfill(rows, feed.key, feed.tracked, columns, LATEST_BY, batch_as_of(raw), tasks=tasks)


def public_history(history: DataFrame, entity: str) -> DataFrame:
    columns = STUDENT_COLUMNS if entity == "students" else COMPANY_COLUMNS
    return history.select(*columns, "valid_from", "valid_to")


def replay(ws: Workspace, entity: str, staged: DataFrame, raw: DataFrame) -> DataFrame:
    """History built batch by batch, each step written before the next.

    The source of batch b is maintained incrementally as the latest row per
    key over the previous source and batch b's valid rows, so a step costs
    the keys plus one batch, not every batch so far.
    """
    feed, rows, columns = _candidates(entity, staged)
    keep = list(dict.fromkeys([*columns, *LATEST_BY]))
    rows = ws.write(rows.select(*keep, "batch_id"), f"{entity}_valid_rows")
    steps = batch_as_of(raw).orderBy("batch_id").collect()
    history = rows.select(
        *columns,
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    ).where(F.lit(False))
    source = None
    for step in steps:
        batch = step["batch_id"]
        new = rows.where(F.col("batch_id") == batch).drop("batch_id")
        candidates = new if source is None else source.unionByName(new)
        source = ws.write(latest_per_key(candidates, feed.key, LATEST_BY), f"{entity}_source", batch)
        history = ws.write(
            scd2_snapshot(history, source, feed.key, feed.tracked, columns, step["as_of"]),
            f"{entity}_history",
            batch,
        )
    return history
