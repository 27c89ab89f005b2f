"""Audit and validation reports over the bronze documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.jobs.tables import load
from hourwise.operators import accounting, audits, forecasts, normalize, series
from hourwise.plans import revisions
from hourwise.plans.folders import FolderRun
from hourwise.plans.warehouse import Warehouse, shared_root
from hourwise.specs import AIR_QUALITY, WEATHER

ANY_FEED = ("weather_", "aq_")


def _weather_hours(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    return normalize.first_hours(load(spark, data_dir, "weather_docs"), WEATHER, measures, prefixes=ANY_FEED)


def range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days won by multi-day (backfill) weather files."""
    return audits.winning_multi_day_files(_weather_hours(spark, data_dir))


def daily_winner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competing files, winning version and kept and lost hours per site and day."""
    return audits.daily_winner_audit(_weather_hours(spark, data_dir))


def superseded_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather hours that vanish because the day's newest file lacks them."""
    return audits.superseded_hours(_weather_hours(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the temperature forecast of each site and hour changes across issues."""
    return audits.forecast_revisions(_weather_hours(spark, data_dir, "temperature_2m"))


def unit_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose files disagree on a measure's unit, per feed and field."""
    weather = audits.unit_disagreements(load(spark, data_dir, "weather_docs"), WEATHER)
    aq = audits.unit_disagreements(load(spark, data_dir, "aq_docs"), AIR_QUALITY)
    return weather.unionByName(aq)


def document_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather documents whose hourly lists are incomplete; those that lose hours are also stored in a side table."""
    docs = load(spark, data_dir, "weather_docs")
    run = FolderRun(Warehouse(spark, shared_root(spark, "shapes")))
    run.append("quarantined_weather_documents", audits.losing_documents(docs, WEATHER), "file_modified_at")
    run.publish()
    return audits.document_shape(docs, WEATHER)


def archive_superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents, then move those that newer ones have replaced on all their days to an archive."""
    run = FolderRun(Warehouse(spark, shared_root(spark, "archive")))
    found = []
    for name, spec in (("weather_docs", WEATHER), ("aq_docs", AIR_QUALITY)):
        revisions.store_documents(run, load(spark, data_dir, name), spec)
        found.append(revisions.archive_superseded(run, spec))
    run.publish()
    return found[0].unionByName(found[1])


def hour_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivered hour, per feed and site: it is in the facts, or was lost for one reason."""
    return accounting.hour_fates(load(spark, data_dir, "weather_docs"), load(spark, data_dir, "aq_docs"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far weather forecasts were off, per site and hours of lead."""
    return forecasts.forecast_accuracy(load(spark, data_dir, "weather_docs"))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges with incomplete facts, with what a manual backfill asks for."""
    feeds = ((load(spark, data_dir, "weather_docs"), WEATHER), (load(spark, data_dir, "aq_docs"), AIR_QUALITY))
    weather, aq = (series.newest_hours(docs, spec).select("site_id", "time") for docs, spec in feeds)
    return accounting.backfill_requests(weather.join(aq, ["site_id", "time"], "left_semi"), load(spark, data_dir, "locations"))


def request_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of both feeds that aren't what was requested for their site."""
    sites = load(spark, data_dir, "locations")
    found = (audits.request_mismatches(load(spark, data_dir, f"{x.name}_docs"), sites, x) for x in (WEATHER, AIR_QUALITY))
    return next(found).unionByName(next(found))


def reload_overwritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace overwritten documents by their latest content, correct the stored facts, and list the days that change."""
    wh = Warehouse(spark, shared_root(spark, "reload"))
    run, table, feeds = FolderRun(wh), "gold_hourly_facts", (WEATHER, AIR_QUALITY)
    for spec in feeds:
        revisions.store_documents(run, load(spark, data_dir, f"{spec.name}_docs"), spec)
    stored = lambda: [run.read(revisions.documents_table(x)).drop("_landed") for x in feeds]
    old = spark.read.parquet(wh.snapshot(series.hourly_facts(*stored()), table))
    weather_days, aq_days = (revisions.drop_overwritten(run, x) for x in feeds)
    run.publish()
    return audits.fact_changes(*revisions.correct_facts(wh, table, old, *stored(), weather_days.union(aq_days).distinct()))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths landed more than once, exact re-deliveries told apart from changed content."""
    weather = audits.duplicate_deliveries(load(spark, data_dir, "weather_docs"), WEATHER.name)
    aq = audits.duplicate_deliveries(load(spark, data_dir, "aq_docs"), AIR_QUALITY.name)
    return weather.unionByName(aq)


def stale_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured sites whose weather or air-quality issues lag the newest issue by more than two days."""
    return audits.stale_sites(
        load(spark, data_dir, "locations"), load(spark, data_dir, "weather_docs"), load(spark, data_dir, "aq_docs"), WEATHER, AIR_QUALITY
    )


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and feed: how long after their version files first land, and how many land over a day late."""
    weather = audits.landing_delays(load(spark, data_dir, "weather_docs"), WEATHER)
    return weather.unionByName(audits.landing_delays(load(spark, data_dir, "aq_docs"), AIR_QUALITY))
