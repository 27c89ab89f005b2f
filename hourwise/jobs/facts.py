"""Jobs over the hourly fact table: facts, their parts, scores and summaries.

All of them start from the bronze weather and air-quality documents and
build the facts with ``hourly_facts`` (newest file per site and day, feeds
aligned on time, pressure delta).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.trapezoid import trapezoid
from hourwise.jobs.tables import load
from hourwise.operators import dimensions, scoring, series
from hourwise.operators.versions import DAY
from hourwise.plans.warehouse import Warehouse, materialize, shared_root
from hourwise.specs import AIR_QUALITY, KPI_BY_METRIC, WEATHER


# File names of either feed carry a version.
PREFIXES = (WEATHER.prefix, AIR_QUALITY.prefix)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_facts(load(spark, data_dir, "weather_docs"), load(spark, data_dir, "aq_docs"))


def hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact table, stored whole in place of the one before."""
    wh = Warehouse(spark, shared_root(spark, "facts"))
    wh.snapshot(_facts(spark, data_dir), "gold_hourly_facts")
    return wh.read("gold_hourly_facts")


def facts_in_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with temperatures in °C, so that scores and ranges compare like with like."""
    return series.facts_in_celsius(load(spark, data_dir, "weather_docs"), load(spark, data_dir, "aq_docs"))


def facts_from_partial_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with the hours of documents that lack one of their measure lists."""
    return series.hourly_facts(load(spark, data_dir, "weather_docs"), load(spark, data_dir, "aq_docs"), partial=True)


def facts_across_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table from weather hours of the old layout and of files that came after it."""
    tables = (load(spark, data_dir, name) for name in ("weather_hourly_legacy", "weather_docs", "aq_docs"))
    return series.facts_across_layouts(*tables)


def align_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest weather and air-quality hours of each site paired on exact time."""
    weather = series.newest_hours(load(spark, data_dir, "weather_docs"), WEATHER, keep_day=True)
    aq = series.newest_hours(load(spark, data_dir, "aq_docs"), AIR_QUALITY, keep_day=True)
    return series.align_feeds(weather, aq, on_day=True).drop(DAY)


def pressure_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure minus that of the previous newest weather hour of the site, across gaps."""
    weather = series.newest_hours(load(spark, data_dir, "weather_docs"), WEATHER, keep_day=True, prefixes=PREFIXES)
    kept = weather.where(F.col("time").isNotNull()).select("site_id", DAY, "time", "surface_pressure")
    out = series.previous_delta(kept, "surface_pressure", ["surface_pressure"], "surface_pressure_delta")
    return out.select("site_id", "time", "surface_pressure", "surface_pressure_delta")


def pressure_slope_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure change over exactly 24 wall-clock hours, the unit of the pressure-slope KPI."""
    weather = series.newest_hours(load(spark, data_dir, "weather_docs"), WEATHER, prefixes=PREFIXES)
    kept = weather.where(F.col("time").isNotNull()).select("site_id", "time", "surface_pressure")
    return series.change_over(kept, "surface_pressure", "surface_pressure_change_24h", hours=24)


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fact hours with calendar attributes (computed from the facts)."""
    return dimensions.time_dim(_facts(spark, data_dir))


def thresholds_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row thresholds dimension; the feeds never change it."""
    return dimensions.thresholds_dim(spark)


def trapezoid_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apparent temperature of every fact scored on its full trapezoid."""
    facts = _facts(spark, data_dir)
    kpi = KPI_BY_METRIC["apparent_temperature"]
    score = scoring.score_columns([kpi], from_columns=False)[0]
    return facts.select("site_id", "time", "apparent_temperature", score)


def kpi_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact scored on the seven KPIs with the thresholds dimension's parameters."""
    return scoring.kpi_scores(_facts(spark, data_dir), dimensions.thresholds_dim(spark))


def kpi_scores_24h_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure-slope KPI on the true 24-hour change, beside the score on the previous-fact delta."""
    facts = materialize(_facts(spark, data_dir).select("site_id", "time", "surface_pressure", "surface_pressure_delta"))
    changed = series.change_over(facts, "surface_pressure", "change_24h", hours=24)
    kpi = KPI_BY_METRIC["surface_pressure_delta"]
    return changed.select(
        "site_id",
        "time",
        F.col("surface_pressure_delta").alias("delta"),
        trapezoid("surface_pressure_delta", kpi.rise, kpi.fall).alias("delta_score"),
        "change_24h",
        trapezoid("change_24h", kpi.rise, kpi.fall).alias("change_24h_score"),
    )


def attach_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with the KPI parameters its thresholds key resolves to."""
    return dimensions.attach_thresholds(_facts(spark, data_dir), dimensions.thresholds_dim(spark))


def attach_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with day, ISO week, month, calendar year and ISO week year from the time dimension."""
    facts = materialize(_facts(spark, data_dir).select("site_id", "time"))
    return dimensions.attach_calendar(facts, dimensions.time_dim(facts))


def range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realistic-range flags per fact; no row is dropped."""
    return scoring.range_flags(_facts(spark, data_dir))


def range_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range fact values per site and calendar month."""
    return scoring.range_violations(_facts(spark, data_dir), ["apparent_temperature", "surface_pressure", "wind_speed_10m"])


def calendar_rollup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: fact count and min, max, mean of every measure."""
    return dimensions.calendar_rollup(_facts(spark, data_dir), "day")


def calendar_rollup_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and ISO week (with its ISO year): fact count and min, max, mean of every measure."""
    return dimensions.calendar_rollup(_facts(spark, data_dir), "iso_week")


def calendar_rollup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and calendar month: fact count and min, max, mean of every measure."""
    return dimensions.calendar_rollup(_facts(spark, data_dir), "month")


def _kpi_means(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    scores = scoring.kpi_scores(_facts(spark, data_dir), dimensions.thresholds_dim(spark))
    names = [c for c in scores.columns if c.endswith("_score")]
    aggs = [F.count(F.lit(1)).alias("hours"), *[F.avg(c).alias(f"{c}_mean") for c in names]]
    return scores.groupBy("site_id", *dimensions.GRAINS[grain](F.col("time"))).agg(*aggs)


def kpi_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each KPI score per site and day."""
    return _kpi_means(spark, data_dir, "day")


def kpi_weekly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each KPI score per site and ISO week (with its ISO year), the dashboard's weekly view."""
    return _kpi_means(spark, data_dir, "iso_week")


def kpi_optimum_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of good conditions: for each site and KPI, unbroken runs of hours at full score."""
    return series.optimum_spells(load(spark, data_dir, "weather_docs"), load(spark, data_dir, "aq_docs"))


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of three measures per site and month."""
    return dimensions.approx_percentiles(_facts(spark, data_dir), ["apparent_temperature", "european_aqi", "surface_pressure"])


def facts_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of configured sites with site name, position and time zone.

    ``locations`` holds one row per configured site, far fewer than facts;
    the join is left to adaptive execution, which broadcasts it when its
    measured size allows.
    """
    facts = _facts(spark, data_dir).select("site_id", "time", "apparent_temperature", "european_aqi")
    sites = load(spark, data_dir, "locations").select("site_id", "site_name", "latitude", "longitude", "timezone")
    joined = facts.join(sites, on="site_id", how="inner")
    return joined.select("site_id", "time", "site_name", "latitude", "longitude", "timezone", "apparent_temperature", "european_aqi")


def daily_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fact hours per configured site and day, zero-filled between its first and last fact day.

    The day grid is generated per site from its own span (``sequence`` of
    dates), so it grows with sites times days and is joined to the counts.
    """
    facts = _facts(spark, data_dir).select("site_id", "time").where(F.col("time").isNotNull())
    counts = facts.groupBy("site_id", F.to_date("time").alias("day")).agg(F.countDistinct("time").alias("fact_hours"))
    spans = counts.groupBy("site_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    grid = spans.select("site_id", F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("day"))
    sites = load(spark, data_dir, "locations").select("site_id", F.regexp_replace("site_name", r"^\s+|\s+$", "").alias("site_name"))
    out = grid.join(sites, on="site_id", how="inner").join(counts, on=["site_id", "day"], how="left")
    return out.select("site_id", "site_name", "day", F.coalesce("fact_hours", F.lit(0)).cast("bigint").alias("fact_hours"))


def unmatched_feed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest hours present in exactly one feed, with their row count there.

    A full outer join of per-(site, time) counts of the two feeds: one
    shuffle by (site, time), no pairing of rows.
    """
    def counts(name: str, spec, feed: str) -> DataFrame:
        hours = series.newest_hours(load(spark, data_dir, name), spec).where(F.col("time").isNotNull())
        return hours.groupBy("site_id", "time").agg(F.count(F.lit(1)).alias(f"_{feed}"))

    both = counts("weather_docs", WEATHER, "weather").join(counts("aq_docs", AIR_QUALITY, "aq"), on=["site_id", "time"], how="full_outer")
    one = both.where(F.col("_weather").isNull() | F.col("_aq").isNull())
    return one.select(
        "site_id",
        "time",
        F.when(F.col("_weather").isNotNull(), "weather").otherwise("aq").alias("feed"),
        F.coalesce("_weather", "_aq").alias("rows"),
    )
