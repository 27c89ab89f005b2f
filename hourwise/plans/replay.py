"""Replay of the daily refresh: how each site's newest hours evolve, landing day by landing day.

Recomputing the newest hours once per landing day would cost days x data.
Instead the replay is derived in one pass: a site-day's winner can only
change on a day when one of its files lands, so only those *events* are
computed (running greatest version per site-day, and the hours of files
with that version landed so far).  Per-site totals per landing day are then
running sums of the event changes over a grid of sites x landing days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.operators import normalize
from hourwise.operators.versions import VERSION
from hourwise.specs import FeedSpec

NO_DAY = "0001-01-01"


def replay_newest_hours(docs: DataFrame, spec: FeedSpec, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Per landing day and site: kept newest hours, distinct days, and days whose winner changed.

    Round ``r`` sees every document landed on or before UTC day ``r``; a path
    counts from its first landing, with the rows of that landing.
    """
    first = normalize.first_landing(docs).withColumn("_landed", F.to_date("file_modified_at"))
    hours = normalize.versioned_hours(first, spec, keep=["_source_file", *keys, "_landed"])
    versioned = hours.where(F.col(VERSION).isNotNull()).select(
        *keys, "_landed", VERSION,
        F.coalesce(F.to_date("time"), F.lit(NO_DAY).cast("date")).alias("_day"),
        F.to_date("time").isNotNull().alias("_dated"),
    )
    site_day = [*keys, "_day"]
    contrib = versioned.groupBy(*site_day, "_dated", VERSION, "_landed").agg(F.count(F.lit(1)).alias("_h"))

    by_landing = Window.partitionBy(*site_day).orderBy("_landed")
    events = (
        contrib.groupBy(*site_day, "_dated", "_landed").agg(F.max(VERSION).alias("_v_day"))
        .withColumn("_win", F.max("_v_day").over(by_landing.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    winners = contrib.select(*site_day, F.col(VERSION).alias("_win"), F.col("_landed").alias("_l2"), "_h")
    kept = (
        events.join(winners, on=[*site_day, "_win"], how="inner")
        .where(F.col("_l2") <= F.col("_landed"))
        .groupBy(*site_day, "_dated", "_landed", "_win")
        .agg(F.sum("_h").alias("_kept"))
    )
    changes = (
        kept.withColumn("_prev_win", F.lag("_win").over(by_landing))
        .withColumn("_prev_kept", F.lag("_kept").over(by_landing))
        .select(
            *keys,
            F.col("_landed").alias("run_day"),
            (F.col("_kept") - F.coalesce("_prev_kept", F.lit(0))).alias("_d_kept"),
            F.when(F.col("_prev_win").isNull() & F.col("_dated"), 1).otherwise(0).alias("_d_days"),
            F.when(F.col("_prev_win").isNotNull() & (F.col("_prev_win") != F.col("_win")) & F.col("_dated"), 1).otherwise(0).alias("_replaced"),
        )
        .groupBy(*keys, "run_day")
        .agg(F.sum("_d_kept").alias("_d_kept"), F.sum("_d_days").alias("_d_days"), F.sum("_replaced").alias("_replaced"))
    )

    rounds = docs.select(F.to_date("file_modified_at").alias("run_day")).distinct()
    last_round = rounds.agg(F.max("run_day")).first()[0]
    starts = changes.groupBy(*keys).agg(F.min("run_day").alias("_first"))
    grid = starts.select(*keys, F.explode(F.sequence("_first", F.lit(last_round), F.expr("INTERVAL 1 DAY"))).alias("run_day"))
    grid = grid.join(rounds, on="run_day", how="inner")

    per_site = Window.partitionBy(*keys).orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(changes, on=[*keys, "run_day"], how="left").fillna(0, ["_d_kept", "_d_days", "_replaced"])
    totals = filled.select(
        "run_day",
        *keys,
        F.sum("_d_kept").over(per_site).cast("bigint").alias("kept_hours"),
        F.sum("_d_days").over(per_site).cast("bigint").alias("days"),
        F.col("_replaced").cast("bigint").alias("replaced_days"),
    )
    return totals.where(F.col("kept_hours") > 0)
