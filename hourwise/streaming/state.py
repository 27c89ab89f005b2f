"""Stateful streaming: a running newest version per site and measurement day.

A built-in streaming aggregate keeps, for every file and day that it covers, the latest landing.  Each micro-batch adds the
groups it changed to a table.  Landing times of a group only rise, so a batch that is written twice changes nothing,
and the greatest version is picked when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourwise.operators import normalize
from hourwise.operators.versions import VERSION
from hourwise.specs import FeedSpec

_GROUP = ("site_id", "day", VERSION, "_source_file")


def newest_version_stream(docs: DataFrame, spec: FeedSpec) -> DataFrame:
    """Streaming updates: the latest landing of each versioned file, per site and day that it covers.

    Documents are reduced to their days before the aggregate, so hours are never exploded or shuffled.
    """
    versioned = normalize.with_version(docs, spec).where(F.col(VERSION).isNotNull())
    days = versioned.select("site_id", F.explode(normalize.dated_days(spec)).alias("day"), VERSION, "_source_file", "file_modified_at")
    return days.groupBy(*_GROUP).agg(F.max("file_modified_at").alias("landed"))


def write_updates(updates: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Start the stream, adding each micro-batch's changed groups to the table at ``path``."""
    add = lambda batch, _: batch.write.mode("append").parquet(path)
    return updates.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).outputMode("update").trigger(availableNow=True).start()


def current_newest(spark: SparkSession, path: str) -> DataFrame:
    """Per site and day: the greatest version so far, the files that carry it and their latest landing."""
    files = spark.read.parquet(path).groupBy(*_GROUP).agg(F.max("landed").alias("landed"))
    versions = files.groupBy("site_id", "day", VERSION).agg(F.count("*").alias("files"), F.max("landed").alias("updated_at"))
    best = versions.groupBy("site_id", "day").agg(F.max_by(F.struct(VERSION, "files", "updated_at"), VERSION).alias("best"))
    return best.select("site_id", "day", F.col(f"best.{VERSION}").alias("latest_version"), "best.files", "best.updated_at")
