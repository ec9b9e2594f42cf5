"""Where a run writes its layer tables.

Intermediate and published tables go under the shared folder the cluster
names in ``spark.checkpoint.dir``, so every executor can read them and a
lost executor never loses a written layer. Only when that setting is unset
on a local session (tests, a laptop) is a private folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one up only for local sessions."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="campusflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


class Workspace:
    """A run's own folder of Parquet tables, and what lasts between runs.

    With a `root`, runs share it: tables that grow (load audit, rejects) gain
    rows from each run, and `table` finds the newest published version of a
    table by name, so a rerun replaces what readers see without touching files
    that others may still read. Without one, everything stays in the run's
    folder under the session's checkpoint folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = (root or shared_folder(spark)).rstrip("/")
        self.root = f"{base}/campusflow-run-{uuid.uuid4().hex}"
        self.lasting = base if root else self.root

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def write(self, df: DataFrame, *parts: str, mode: str = "overwrite") -> DataFrame:
        """Write `df` as a Parquet table and return the table read back, which
        also cuts the lineage of everything computed before it."""
        p = self.path(*parts)
        df.write.mode(mode).option("compression", "zstd").parquet(p)
        return self.spark.read.schema(df.schema).parquet(p)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to a table that grows from run to run; returns all of it."""
        p = f"{self.lasting}/{name}"
        df.write.mode("append").parquet(p)
        return self.spark.read.schema(df.schema).parquet(p)

    def publish(self, tables: dict[str, str]) -> None:
        """Make the tables at these paths the ones that `table` finds by name."""
        rows = self.spark.createDataFrame(list(tables.items()), "table_name string, location string")
        self.append(rows.withColumn("published_at", F.current_timestamp()), "published_tables")

    def locations(self) -> dict[str, str]:
        """Where the newest version of every published table, or part of one, lies.

        Tables published in one step appear together: look up all that belong
        together at once.
        """
        if not self.has("published_tables"):
            return {}
        known = self.spark.read.parquet(f"{self.lasting}/published_tables")
        newest = known.groupBy("table_name").agg(F.max_by("location", "published_at").alias("location"))
        return {r.table_name: r.location for r in newest.collect()}

    def has(self, name: str) -> bool:
        """Whether a growing table of this name exists."""
        files, path = self._files(f"{self.lasting}/{name}")
        return files.exists(path)

    def folders(self, path: str) -> list[str]:
        """The names of the folders in a folder."""
        files, path = self._files(path)
        return [found.getPath().getName() for found in files.listStatus(path) if found.isDirectory()]

    def _files(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def table(self, name: str) -> DataFrame:
        """The newest published table of this name."""
        newest = self.locations().get(name)
        if newest is None:
            raise LookupError(f"no table named {name} in {self.lasting}")
        return self.spark.read.parquet(newest)
