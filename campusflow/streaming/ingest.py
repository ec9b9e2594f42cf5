"""Append newly landed CSV files to the raw tables, each file exactly once.

A file stream over the landing folder picks up files not seen before; the
checkpoint records which files each micro-batch took, so a stop and restart
resumes where it left off and a rerun with nothing new adds nothing. The
file source never splits a file across micro-batches, so each file is taken
whole. Each micro-batch writes to folders named after its id with overwrite
mode, so a micro-batch replayed after a failure replaces its own output
instead of duplicating it. Raw tables are only ever appended to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans.feeds import FEEDS, LINEAGE_COLUMNS
from campusflow.plans.raw import load_lines
from campusflow.sources.files import number_lines

BATCH_FOLDER = "ingest_batch"


def _lines_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_root).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block_start"),
    )


def ingest_new_files(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    checkpoint: str,
    load_time: dt.datetime,
    max_files_per_trigger: int | None = None,
) -> int:
    """Load every file under landing_root not loaded before into
    raw_root/<entity>, with load_ts = load_time, and stop when caught up.
    Returns the number of micro-batches run."""
    batches = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines_path = f"{raw_root}/_lines/{BATCH_FOLDER}={batch_id}"
        numbered = number_lines(batch).withColumn("entity", F.split_part("file_name", F.lit("/"), F.lit(1)))
        numbered.write.mode("overwrite").parquet(lines_path)
        lines = session.read.parquet(lines_path)
        for entity, feed in FEEDS.items():
            rows = load_lines(lines.where(F.col("entity") == entity), feed, load_time)
            rows.write.mode("overwrite").parquet(f"{raw_root}/{entity}/{BATCH_FOLDER}={batch_id}")
        batches.append(batch_id)

    query = (
        _lines_stream(spark, landing_root, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(batches)


def read_raw(spark: SparkSession, raw_root: str, entity: str) -> DataFrame:
    """A raw table built by ingest_new_files (all micro-batches)."""
    feed = FEEDS[entity]
    df = spark.read.parquet(f"{raw_root}/{entity}")
    return df.select(*feed.columns, *LINEAGE_COLUMNS)
