"""Reloading the raw tables batch by batch, with one audit of all loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.keys import timestamp_literal
from campusflow.plans.feeds import FEEDS
from campusflow.plans.raw import fits_widths
from campusflow.workspace import Workspace

AUDIT = "reload_audit"


def reload_batch(ws: Workspace, rows: dict[str, DataFrame], manifest: DataFrame, batch: str, loaded_at: dt.datetime) -> None:
    """Replace the stored raw tables of all feeds by a batch's rows, and audit the load.

    The new tables take the place of the old ones in one step, so readers never find
    tables of two loads. Over-wide rows are skipped and repeated ones kept. The audit
    gets a row for each feed, also if the batch has none for it.
    """
    for entity, df in rows.items():
        fitting = df.where(F.col("batch_id") == batch).where(fits_widths(FEEDS[entity], trimmed=False))
        ws.write(fitting, "reloaded", batch, entity)
    ws.publish({f"raw_{entity}": ws.path("reloaded", batch, entity) for entity in rows})
    stored, counts = ws.locations(), None
    for entity in rows:
        of_entity = ws.spark.read.parquet(stored[f"raw_{entity}"]).agg(F.count("*").alias("row_count")).withColumn("feed", F.lit(entity))
        counts = of_entity if counts is None else counts.unionByName(of_entity)
    declared = manifest.where(F.col("batch_id") == batch).groupBy(F.col("entity").alias("feed")).agg(F.sum("declared_rows").alias("declared"))
    audit = counts.join(declared, "feed", "left").withColumn("expected_rows", F.coalesce("declared", F.lit(0)))
    status = F.when(F.col("row_count") == F.col("expected_rows"), "SUCCESS").otherwise("PARTIAL").alias("status")
    entity = F.concat(F.lit("RAW_"), F.upper("feed")).alias("entity")
    ws.append(audit.select(F.lit(batch).alias("batch_id"), entity, "expected_rows", "row_count", status, timestamp_literal(loaded_at).alias("loaded_at")).coalesce(1), AUDIT)


def reload_all(ws: Workspace, rows: dict[str, DataFrame], manifest: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Load every batch in order; returns the audit, with the loads of earlier runs."""
    batches = sorted({r.batch_id for df in rows.values() for r in df.select("batch_id").distinct().collect()})
    for batch in batches:
        reload_batch(ws, rows, manifest, batch, loaded_at)
    return ws.spark.read.parquet(f"{ws.lasting}/{AUDIT}")
