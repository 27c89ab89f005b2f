"""Data-quality reports over documents and versions.

Every report is an aggregation: partial aggregation runs before each
shuffle, and no group's rows are collected into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.functions.paths import file_version
from hourwise.functions.time import known_zone, offset_fits, parse_hour
from hourwise.operators.normalize import first_hours, first_landing
from hourwise.operators.versions import DAY, VERSION, newest_per_day
from hourwise.specs import FeedSpec

KEYS = ("site_id",)


def winning_multi_day_files(hours: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Site-days won by files whose hours cover more than one measurement day.

    ``hours`` are versioned hourly rows with ``_source_file``, keys, ``time``
    and ``source_file_timestamp``.
    """
    dated = hours.where(F.col("time").isNotNull())
    coverage = dated.groupBy("_source_file").agg(F.countDistinct(F.to_date("time")).alias("days_covered"))
    winners = newest_per_day(dated, keys=keys, keep_day=True)
    per_day = winners.groupBy(*keys, F.col(DAY).alias("day"), "_source_file", VERSION).agg(F.count(F.lit(1)).alias("hours"))
    multi = per_day.join(coverage.where(F.col("days_covered") > 1), on="_source_file", how="inner")
    return multi.select(*keys, "day", "_source_file", VERSION, "hours", "days_covered")


def daily_winner_audit(hours: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per site and measurement day: competing files, winning version, kept and lost hours.

    ``hours`` hold every hour, versioned or not.  Lost hours are distinct times
    present that day in versioned files but in none of the winners.
    """
    dated = hours.where(F.col("time").isNotNull()).withColumn(DAY, F.to_date("time"))
    win = dated.withColumn("_win", F.max(VERSION).over(Window.partitionBy(*keys, DAY)))
    is_winner = F.col(VERSION) == F.col("_win")
    per_time = win.groupBy(*keys, DAY, "time").agg(
        F.max(F.col(VERSION).isNotNull().cast("int")).alias("_versioned"),
        F.max(F.coalesce(is_winner, F.lit(False)).cast("int")).alias("_won"),
    )
    lost = per_time.groupBy(*keys, DAY).agg(F.count(F.when((F.col("_versioned") == 1) & (F.col("_won") == 0), 1)).alias("lost_hours"))
    summary = win.groupBy(*keys, DAY).agg(
        F.countDistinct(F.when(F.col(VERSION).isNotNull(), F.col("_source_file"))).alias("files"),
        F.countDistinct(F.when(F.col(VERSION).isNull(), F.col("_source_file"))).alias("unversioned_files"),
        F.max(VERSION).alias("winning_version"),
        F.countDistinct(F.when(is_winner, F.col("_source_file"))).alias("winning_files"),
        F.count(F.when(is_winner, 1)).alias("kept_hours"),
    )
    out = summary.join(lost, on=[*keys, DAY], how="inner")
    return out.select(*keys, F.col(DAY).alias("day"), "files", "unversioned_files", "winning_version", "winning_files", "kept_hours", "lost_hours")


def superseded_hours(hours: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Hours some file of the day has but no winning file has, with the versions involved."""
    dated = hours.where(F.col("time").isNotNull() & F.col(VERSION).isNotNull()).withColumn(DAY, F.to_date("time"))
    per_time = dated.groupBy(*keys, DAY, "time").agg(F.max(VERSION).alias("last_version"))
    day_best = per_time.withColumn("winning_version", F.max("last_version").over(Window.partitionBy(*keys, DAY)))
    return day_best.where(F.col("last_version") < F.col("winning_version")).select(*keys, "time", "last_version", "winning_version")


def forecast_revisions(hours: DataFrame, value: str = "temperature_2m", keys: Sequence[str] = KEYS) -> DataFrame:
    """Per site and hour: issued versions, first and last, their mean value and the overall range.

    Two-level aggregation: per (site, hour, version) first, so an hour revised
    by many issues is combined map-side before the per-hour step.
    """
    dated = hours.where(F.col("time").isNotNull() & F.col(VERSION).isNotNull())
    per_version = dated.groupBy(*keys, "time", VERSION).agg(
        F.avg(value).alias("_mean"), F.min(value).alias("_lo"), F.max(value).alias("_hi")
    )
    return per_version.groupBy(*keys, "time").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(VERSION).alias("first_version"),
        F.max(VERSION).alias("last_version"),
        F.min_by("_mean", VERSION).alias("temperature_first"),
        F.max_by("_mean", VERSION).alias("temperature_last"),
        (F.max("_hi") - F.min("_lo")).alias("temperature_range"),
    )


def unit_disagreements(docs: DataFrame, spec: FeedSpec, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per site and units field: distinct non-NULL units if more than one, files, and files off the majority.

    The majority unit is the one on most rows; ties go to the unit sorting
    first by code point (Spark compares strings byte-wise in UTF-8, which is
    code-point order).  Text is compared exactly as stored.
    """
    fields = ["time", *spec.measure_names]
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col("hourly_units")[f].alias("unit")) for f in fields])
    stacked = (
        docs.where(F.col("hourly_units").isNotNull())
        .select(*keys, "_source_file", F.inline(pairs))
        .where(F.col("unit").isNotNull())
    )
    group = [*keys, "field"]
    per_unit = stacked.groupBy(*group, "unit").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_unit.groupBy(*group).agg(
        F.count(F.lit(1)).alias("units"),
        F.min_by("unit", F.struct(-F.col("_n"), F.col("unit"))).alias("_major"),
    ).where(F.col("units") >= 2)
    flagged = stacked.join(summary, on=group, how="inner")
    files = flagged.groupBy(*group).agg(
        F.first("units").alias("units"),
        F.countDistinct("_source_file").alias("files"),
        F.countDistinct(F.when(F.col("unit") == F.col("_major"), F.col("_source_file"))).alias("_major_files"),
    )
    return files.select(*keys, F.lit(spec.name).alias("feed"), "field", "units", "files", (F.col("files") - F.col("_major_files")).alias("minority_files"))


def with_shape(docs: DataFrame, spec: FeedSpec) -> DataFrame:
    """Distinct documents with list count, NULL lists, short lists, bad and repeated times.

    NULL times are bad, and never count as repeats of each other.
    """
    names = ["time", *spec.measure_names]
    lists = [F.col("hourly")[n] for n in names]
    sizes = [F.size(c) for c in lists]
    longest = F.greatest(*[F.coalesce(s, F.lit(0)) for s in sizes])
    null_lists = sum(F.when(c.isNull(), 1).otherwise(0) for c in lists)
    short_lists = sum(F.when(c.isNotNull() & (F.size(c) < longest), 1).otherwise(0) for c in lists)
    times = F.col("hourly")["time"]
    bad_times = F.size(F.filter(times, lambda t: parse_hour(t).isNull()))
    stated = F.filter(times, lambda t: t.isNotNull())
    counts = {
        "time_count": F.when(times.isNotNull(), F.size(times)),
        "null_lists": null_lists,
        "short_lists": short_lists,
        "null_times": F.coalesce(F.when(times.isNotNull(), bad_times), F.lit(0)),
        "repeated_times": F.coalesce(F.when(times.isNotNull(), F.size(stated) - F.size(F.array_distinct(stated))), F.lit(0)),
    }
    return docs.dropDuplicates().withColumns({name: count.cast("int") for name, count in counts.items()})


def document_shape(docs: DataFrame, spec: FeedSpec) -> DataFrame:
    """The counts of ``with_shape`` for each distinct document that has a problem."""
    problems = ("null_lists", "short_lists", "null_times", "repeated_times")
    return with_shape(docs, spec).select("_source_file", "site_id", "time_count", *problems).where(" OR ".join(f"{x} > 0" for x in problems))


def losing_documents(docs: DataFrame, spec: FeedSpec) -> DataFrame:
    """Distinct documents of which hours get lost: a list is missing, or times can't be read."""
    return with_shape(docs, spec).where("null_lists > 0 OR null_times > 0").select(*docs.columns)


def superseded_files(docs: DataFrame, spec: FeedSpec, keys: Sequence[str] = KEYS) -> DataFrame:
    """Files that a newer file has replaced on every day they cover, with their version, days and hours.

    Hours without a readable time are left out.  Files without a version or without hours are never listed, as
    they may yet be repaired.
    """
    hours = first_hours(docs, spec).where(F.col(VERSION).isNotNull() & F.col("time").isNotNull())
    days = hours.groupBy("_source_file", *keys, F.to_date("time").alias(DAY), VERSION).agg(F.count("*").alias("n"))
    newest = F.max(VERSION).over(Window.partitionBy(*keys, DAY))
    files = days.withColumn("_beaten", F.col(VERSION) < newest).groupBy("_source_file", VERSION)
    found = files.agg(F.bool_and("_beaten").alias("_beaten"), F.countDistinct(DAY).alias("days"), F.sum("n").alias("hours"))
    return found.where("_beaten").select(F.lit(spec.name).alias("feed"), "_source_file", VERSION, "days", "hours")


def request_mismatches(docs: DataFrame, sites: DataFrame, spec: FeedSpec, far: float = 0.1) -> DataFrame:
    """Documents that aren't what was requested for their site: place, time zone, UTC offset or temperature unit.

    A place may be ``far`` degrees off, as documents state the nearest grid point.  The offset is judged at the first
    readable time.  A flag is NULL if a value that it needs is missing or the zone is unknown.
    """
    asked = sites.select("site_id", *(F.col(x).alias(f"_{x}") for x in ("latitude", "longitude", "timezone", "temperature_unit")))
    rows = first_landing(docs).join(asked, "site_id")
    zone, start = F.col("_timezone"), F.filter(F.transform(F.col("hourly")["time"], parse_hour), lambda t: t.isNotNull())
    rows = rows.withColumn("_start", F.try_element_at(start, F.lit(1)))
    off = [F.abs(F.col(x) - F.col(f"_{x}")) > far for x in ("latitude", "longitude")]
    complete = F.col("_start").isNotNull() & F.col("utc_offset_seconds").isNotNull() & known_zone(zone)
    unit = F.when(F.col("_temperature_unit") == "celsius", "°C").when(F.col("_temperature_unit") == "fahrenheit", "°F")
    flags = {
        "wrong_place": F.when(off[0].isNotNull() & off[1].isNotNull(), off[0] | off[1]),
        "wrong_timezone": F.col("timezone") != zone,
        "wrong_offset": F.when(complete, ~offset_fits(F.col("utc_offset_seconds"), F.col("_start"), zone)),
        "wrong_unit": F.col("hourly_units")["temperature_2m"] != unit if "temperature_2m" in spec.measure_names else F.lit(None).cast("boolean"),
    }
    found = rows.select(F.lit(spec.name).alias("feed"), "_source_file", "site_id", *(flag.alias(name) for name, flag in flags.items()))
    return found.where(" OR ".join(flags))


def fact_changes(old: DataFrame, new: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per site and day with a difference: facts of ``old`` without an equal one in ``new``, and the reverse.

    NULLs are equal, and repeated facts pair one to one.  Both tables are counted together, so no fact is joined.
    """
    both = old.withColumn("_n", F.lit(1)).unionByName(new.withColumn("_n", F.lit(-1)))
    left = both.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    found = left.groupBy(*keys, F.to_date("time").alias("day"))
    return found.agg(F.sum(F.greatest("_n", F.lit(0))).alias("removed"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("added"))


def duplicate_deliveries(docs: DataFrame, feed: str, path: str = "_source_file", landed: str = "file_modified_at") -> DataFrame:
    """Paths with two or more rows: copies, distinct variants (NULLs equal) and landing span.

    Variants come from grouping by every column, which treats NULLs as equal
    and combines exact copies before the shuffle.
    """
    variants = docs.groupBy(*docs.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_path = variants.groupBy(path).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.min(landed).alias("first_landed"),
        F.max(landed).alias("last_landed"),
    )
    return per_path.where(F.col("copies") >= 2).select(path, F.lit(feed).alias("feed"), "copies", "variants", "first_landed", "last_landed")


def _newest_issue(docs: DataFrame, spec: FeedSpec, out: str) -> DataFrame:
    """Greatest file version per site; files without a valid version do not count."""
    v = file_version("_source_file", [spec.prefix])
    return docs.select("site_id", v.alias("_v")).where(F.col("_v").isNotNull()).groupBy("site_id").agg(F.max("_v").alias(out))


def stale_sites(sites: DataFrame, weather_docs: DataFrame, aq_docs: DataFrame, weather: FeedSpec, aq: FeedSpec, max_age_days: int = 2) -> DataFrame:
    """Per configured site: newest issue of each feed, whole days it lags, and whether the site is stale.

    The lag is counted in calendar days (UTC) from the newest issue of any
    site and either feed, the last fetch run present in the data, so the
    report needs no wall clock and repeats exactly.  That reference is one
    scalar subquery over the per-site maxima.  A site is stale when a feed
    has no versioned file or lags by more than ``max_age_days`` days.  All
    work is per-site aggregation, combined map-side before the shuffle.
    """
    w = _newest_issue(weather_docs, weather, "newest_weather_version")
    a = _newest_issue(aq_docs, aq, "newest_aq_version")
    everywhere = w.select(F.col("newest_weather_version").alias("v")).unionByName(a.select(F.col("newest_aq_version").alias("v")))
    reference = F.to_date(everywhere.agg(F.max("v")).scalar())
    joined = sites.select("site_id").join(w, on="site_id", how="left").join(a, on="site_id", how="left")
    w_lag = F.datediff(reference, F.to_date("newest_weather_version"))
    a_lag = F.datediff(reference, F.to_date("newest_aq_version"))
    late = F.coalesce(w_lag > max_age_days, F.lit(True)) | F.coalesce(a_lag > max_age_days, F.lit(True))
    return joined.select(
        "site_id",
        "newest_weather_version",
        "newest_aq_version",
        w_lag.alias("weather_days_behind"),
        a_lag.alias("aq_days_behind"),
        late.alias("stale"),
    )


def landing_delays(docs: DataFrame, spec: FeedSpec, late_hours: int = 24) -> DataFrame:
    """Per site: versioned files, files first landed more than ``late_hours`` after their version, mean and greatest delay.

    A path counts once, at its first landing.  The delay is the wall-clock
    difference between that landing and the UTC stamp in the file name;
    both are UTC ``timestamp_ntz`` values, so no time zone is applied.  Two
    aggregations: per path (combined map-side), then per site.
    """
    first = docs.groupBy("_source_file", "site_id").agg(F.min("file_modified_at").alias("_first"))
    versioned = first.withColumn("_v", file_version("_source_file", [spec.prefix])).where(F.col("_v").isNotNull())
    seconds = F.expr("CAST(CAST(_first - _v AS INTERVAL SECOND) AS DECIMAL(20, 6))")
    delays = versioned.select("site_id", seconds.alias("_s"))
    hours = F.col("_s").cast("double") / 3600.0
    return delays.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_s") > late_hours * 3600, 1)).alias("late_files"),
        F.avg(hours).alias("mean_delay_hours"),
        F.max(hours).alias("max_delay_hours"),
    ).select("site_id", F.lit(spec.name).alias("feed"), "files", "late_files", "mean_delay_hours", "max_delay_hours")
