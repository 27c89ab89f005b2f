"""Where tables live: one root folder in shared storage, one catalog database.

Two kinds of table, as the pipeline needs them:

* **append tables** grow through streaming writes; the file sink's own log
  makes each micro-batch visible exactly once, and every table has its own
  checkpoint folder.
* **snapshot tables** are replaced by each run of a batch query.  The new
  result is written to a fresh folder and the catalog table is then pointed
  at it in one metadata change, so readers see the old or the new snapshot,
  never a mix.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored runs: the cluster's ``spark.checkpoint.dir``.

    A checkpoint dir set on the context counts too.  Only a local session
    (tests, a single machine) may run without it: a folder under the system
    temp dir is then made and set as the checkpoint dir.  On a cluster a
    missing setting is an error, never a machine-local folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name shared storage that every executor can reach")
        import tempfile

        base = tempfile.mkdtemp(prefix="hourwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def shared_root(spark: SparkSession, purpose: str = "hourwise") -> str:
    """A fresh folder for one run, under ``checkpoint_base``."""
    return os.path.join(checkpoint_base(spark), f"{purpose}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared checkpoint folder, lineage cut.

    For a result that several branches of one job read: each branch then
    scans the saved copy instead of recomputing it.  A reliable checkpoint in
    shared storage survives the loss of the executors that wrote it.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from its files, for narrow rows that select from large tables.

    The planner knows the size of files, unlike that of a computed result: while the rows are few, a join
    broadcasts them at once instead of shuffling the large table first.
    """
    folder = shared_root(df.sparkSession, "saved")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """A setting of the session for the work that is planned and run within."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Warehouse:
    """Tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        self.database = database or f"hourwise_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{os.path.join(root, '_catalog')}'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def checkpoint(self, table: str) -> str:
        return os.path.join(self.root, "_checkpoints", table)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def read_stream(self, table: str) -> DataFrame:
        """New rows of an append table as a stream (the table's files as a file source)."""
        return self.spark.readStream.table(self.name(table))

    def snapshot(self, df: DataFrame, table: str) -> str:
        """Replace ``table`` with ``df``: write a new folder, then repoint the catalog table."""
        folder = os.path.join(self.path(table), f"snapshot-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").parquet(folder)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        else:
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{folder}'")
        return folder

    def append_stream(self, stream: DataFrame, table: str, available_now: bool = True, query_name: str | None = None):
        """Start appending ``stream`` to ``table`` with its own checkpoint; returns the query.

        With ``available_now`` the query processes everything available and
        stops, which is how scheduled runs use it; a rerun with no new input
        adds nothing.
        """
        writer = (
            stream.writeStream.format("parquet")
            .option("checkpointLocation", self.checkpoint(table))
            .option("path", os.path.join(self.path(table), "data"))
            .outputMode("append")
        )
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        return writer.toTable(self.name(table))

    def append_batch(self, df: DataFrame, table: str, partition_by: str | None = None) -> None:
        """Append a batch result to an append table (creating it on first use, optionally partitioned)."""
        if self.exists(table):
            df.write.mode("append").insertInto(self.name(table))
        else:
            writer = df.write.format("parquet").option("path", os.path.join(self.path(table), "data"))
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.saveAsTable(self.name(table))

    def staging(self, table: str) -> str:
        """A fresh folder for an intermediate result of one run of ``table``."""
        return os.path.join(self.root, "_staging", f"{table}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}")
