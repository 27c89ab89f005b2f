"""Jobs that reshape bronze documents into silver rows, and the old-layout version jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.paths import file_version
from hourwise.functions.time import parse_hour as parse_hour_text
from hourwise.jobs.tables import load
from hourwise.operators import normalize, versions
from hourwise.operators.series import newest_hours
from hourwise.specs import AIR_QUALITY, WEATHER

LEGACY_COLUMNS = ["_source_file", "site_id", "time", *WEATHER.measure_names, "source_file_timestamp"]


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per weather document and hour; every bronze row counts."""
    return normalize.hourly_rows(load(spark, data_dir, "weather_docs"), WEATHER)


def air_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per air-quality document and hour; every bronze row counts."""
    return normalize.hourly_rows(load(spark, data_dir, "aq_docs"), AIR_QUALITY)


def weather_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather unit struct flattened to ``<measure>_unit`` columns, text unchanged."""
    return normalize.units(load(spark, data_dir, "weather_docs"), WEATHER)


def air_quality_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality unit struct flattened to ``<measure>_unit`` columns, text unchanged."""
    return normalize.units(load(spark, data_dir, "aq_docs"), AIR_QUALITY)


def weather_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather header plus the version parsed from the file name (NULL kept)."""
    return normalize.metadata(load(spark, data_dir, "weather_docs"), WEATHER)


def air_quality_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality header plus the version parsed from the file name (NULL kept)."""
    return normalize.metadata(load(spark, data_dir, "aq_docs"), AIR_QUALITY)


def file_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version of every distinct weather path."""
    paths = load(spark, data_dir, "weather_docs").select("_source_file").distinct()
    return paths.select("_source_file", file_version("_source_file", [WEATHER.prefix]).alias("source_file_timestamp"))


def zip_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality lists aligned by position, with the raw time text and the position."""
    return normalize.zip_positions(load(spark, data_dir, "aq_docs"), AIR_QUALITY)


def parse_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct hour text of the weather documents, parsed as wall-clock time."""
    texts = load(spark, data_dir, "weather_docs").select(F.explode("hourly.time").alias("time_text"))
    distinct = texts.where(F.col("time_text").isNotNull()).distinct()
    return distinct.select("time_text", parse_hour_text("time_text").alias("time"))


def local_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather hours with their UTC time from the document's own offset."""
    return normalize.hours_with_utc(load(spark, data_dir, "weather_docs"), WEATHER)


def attach_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and wind of every weather hour beside the units of its file."""
    docs = load(spark, data_dir, "weather_docs")
    hours = normalize.hourly_rows(docs, WEATHER)
    unit_rows = normalize.units(docs, WEATHER)
    return normalize.attach_units(hours, unit_rows, ["temperature_2m", "wind_speed_10m"])


def attach_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather hour joined to the version of its file from per-file metadata."""
    docs = load(spark, data_dir, "weather_docs")
    hours = normalize.hourly_rows(docs, WEATHER)
    meta = normalize.metadata(docs, WEATHER)
    return normalize.attach_version(hours, meta)


def latest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest weather hours per site and measurement day, version from the file name."""
    return newest_hours(load(spark, data_dir, "weather_docs"), WEATHER)


def latest_hourly_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest air-quality hours per site and measurement day."""
    return newest_hours(load(spark, data_dir, "aq_docs"), AIR_QUALITY)


def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.with_site_from_path(load(spark, data_dir, "weather_hourly_legacy")).select(*LEGACY_COLUMNS)


def _weather_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = load(spark, data_dir, "weather_docs").select("_source_file").distinct()
    return paths.select("_source_file", file_version("_source_file", [WEATHER.prefix]).alias("source_file_timestamp"))


def drop_unversioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old-layout rows that carry a stored version, every occurrence kept."""
    return versions.drop_unversioned(_legacy(spark, data_dir))


def latest_file_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old-layout rows of the greatest stored version per site and measurement day."""
    return versions.newest_per_day(_legacy(spark, data_dir)).select(*LEGACY_COLUMNS)


def resolve_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old-layout rows with the metadata version, else the stored one; rows of unknown files drop."""
    return versions.resolve_version(_legacy(spark, data_dir), _weather_file_versions(spark, data_dir))


def latest_hourly_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest file per site and day over old-layout rows, with the resolved version."""
    resolved = versions.resolve_version(_legacy(spark, data_dir), _weather_file_versions(spark, data_dir))
    return versions.newest_per_day(resolved).select(*LEGACY_COLUMNS)


def table_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole bronze air-quality table as one batch, exactly as stored."""
    return load(spark, data_dir, "aq_docs")


def replay_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and site, how the newest weather hours evolve as files keep landing."""
    from hourwise.plans.replay import replay_newest_hours

    return replay_newest_hours(load(spark, data_dir, "weather_docs"), WEATHER)
