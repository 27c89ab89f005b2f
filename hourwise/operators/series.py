"""Time-series steps over the newest hours: feed alignment, lag and fixed-offset change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.operators.normalize import covered_days, fill_missing_lists, first_landing, hourly_rows, versioned_hours, with_version
from hourwise.operators.versions import DAY, VERSION, newest_per_day, resolve_version, with_site_from_path
from hourwise.plans.warehouse import materialize, saved
from hourwise.specs import AIR_QUALITY, FACT_MEASURES, KPIS, THRESHOLDS_ID, WEATHER, FeedSpec, Kpi

KEYS = ("site_id",)
LANDED = "file_modified_at"

# Facts of equal time are ordered by these, then by pressure.
TIE_BREAK = [m for m in FACT_MEASURES if m != "surface_pressure"]


def newest_hours(
    docs: DataFrame,
    spec: FeedSpec,
    keys: Sequence[str] = KEYS,
    keep_day: bool = False,
    prefixes: Sequence[str] | None = None,
    partial: bool = False,
    carry: Sequence[str] = (),
    within: DataFrame | None = None,
) -> DataFrame:
    """Newest hours of one feed from bronze documents.

    Each path counts once with its earliest landing; the lists become hours;
    the version comes from the file name; per site and measurement day only
    the hours of the greatest-version files stay (ties kept; hours of a NULL
    ``time`` form one group per site).  ``prefixes`` widens the accepted file
    name prefixes (default: the feed's own).  With ``partial``, a document
    that lacks a measure list keeps its hours, with NULL there.  ``carry``
    names further document columns that its hours keep.  ``within`` has the
    keys and ``_day``: only hours of these days are given then, and while they
    have few files, other documents aren't moved.

    The rule is that of ``newest_per_day``, decided on one row per (file, landing,
    day) instead of per hour: the earliest landing of each path and the winning
    files of every (site, day) come from those narrow rows.  Only then do
    documents move, once, to meet their won days by path; copies are removed
    where they arrive, and hours are first shuffled by whatever consumes them.
    A file's won days are at most the days it covers.
    """
    files = with_version(docs, spec, prefixes=prefixes).where(F.col(VERSION).isNotNull() & F.col("_source_file").isNotNull())
    if partial:
        files = fill_missing_lists(files, spec)
    won = files_of_newest_days(landed_days(files, spec, keys), keys)
    won = won if within is None else won.join(within, [*keys, DAY], "left_semi")
    won_days = won.groupBy("_source_file", LANDED).agg(F.collect_list(_day_tag(keys)).alias("_won")).withColumnRenamed(LANDED, "_first_landed")
    won_days = won_days if within is None else saved(won_days)

    winners = files.join(won_days, on="_source_file", how="inner").where(F.col(LANDED) == F.col("_first_landed")).distinct()
    kept = hourly_rows(winners, spec, keep=["_source_file", *keys, VERSION, *carry, "_won"]).withColumn(DAY, F.to_date("time"))
    kept = kept.where(F.array_contains("_won", _day_tag(keys)))
    out = ["_source_file", *keys, "time", *spec.measure_names, VERSION, *carry]
    return kept.select(*out, DAY) if keep_day else kept.select(*out)


def landed_days(files: DataFrame, spec: FeedSpec, keys: Sequence[str] = KEYS) -> DataFrame:
    """One narrow row per file, landing and measurement day that it gives hours for.

    ``files`` are documents with their version.  ``_day`` is NULL for hours without a readable
    time.  A landing that gives no hours leaves one row with ``_hours`` false, as it may be the earliest of its path.
    """
    days = files.select("_source_file", LANDED, *keys, VERSION, covered_days(spec).alias("_days"))
    has_hours = F.coalesce(F.size("_days") > 0, F.lit(False)).alias("_hours")
    return days.select("_source_file", LANDED, *keys, VERSION, F.explode_outer("_days").alias(DAY), has_hours).distinct()


def files_of_newest_days(days: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows of ``landed_days`` whose file has the greatest version of its site and day, ties kept.

    Only the earliest landing of each path counts.
    """
    first = F.min(LANDED).over(Window.partitionBy("_source_file"))
    counted = days.withColumn("_first", first).where("_hours").where(F.col(LANDED) == F.col("_first")).drop("_first")
    by_day = Window.partitionBy(*keys, DAY).orderBy(F.col(VERSION).desc())
    return counted.withColumn("_rank", F.rank().over(by_day)).where(F.col("_rank") == 1).drop("_rank")


def _day_tag(keys: Sequence[str]) -> Column:
    """(keys, day) as one struct; NULL fields of structs compare equal in ``array_contains``."""
    return F.struct(*[F.col(k) for k in keys], F.col(DAY))


def align_feeds(weather: DataFrame, aq: DataFrame, keys: Sequence[str] = KEYS, on_day: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Inner equi-join of the two feeds on keys and exact ``time``.

    An hour missing from either feed drops; NULL times never match; repeated
    hours multiply.  With ``on_day`` both sides carry ``_day`` (the date of
    ``time``) and it joins too; as ``time`` fixes the day this changes no
    match, and the day stays on the rows for the per-day delta window.
    ``carry`` names further weather columns to keep.
    """
    on = [*keys, DAY, "time"] if on_day else [*keys, "time"]
    w = weather.select(*on, *WEATHER.measure_names, *carry)
    a = aq.select(*on, *AIR_QUALITY.measure_names)
    return w.join(a, on=on, how="inner")


def previous_delta(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    out: str,
    keys: Sequence[str] = KEYS,
    time: str = "time",
) -> DataFrame:
    """``value`` minus that of the previous row of the same keys by ``time``.

    Rows with equal ``time`` are ordered by ``order`` ascending, NULLs first.
    The previous row may be hours or days earlier; the first row of a series
    and rows where either value is NULL give NULL.

    A single window over a whole series would put one site's history in one
    task, so the lag is split: a window per (keys, day) handles all but the
    first row of each day, and the first row takes the last value of the
    series' previous day, found by a lag over one summary row per (keys, day).
    The day summaries grow with the number of days, not with the rows.
    """
    had_day = DAY in df.columns
    rows = steps_within_days(df if had_day else df.withColumn(DAY, F.to_date(time)), value, order, keys, time)

    # One summary row per (keys, day), taken from the same window pass, so
    # the rows are shuffled once and the summary branch reuses that exchange.
    carry = carried_over(rows.where(F.col("_pos") == 1).select(*keys, DAY, "_day_last"), keys)
    result = delta_of_steps(rows, carry, value, out, keys)
    return result if had_day else result.drop(DAY)


def steps_within_days(rows: DataFrame, value: str, order: Sequence[str], keys: Sequence[str] = KEYS, time: str = "time") -> DataFrame:
    """``rows``, which carry their ``_day``, with the value before each one, its place and the last value of its day."""
    tie_break = [*order, *([] if value in order else [value])]
    ordering = [F.col(time).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    in_day = Window.partitionBy(*keys, DAY).orderBy(*ordering)
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        rows.withColumn("_prev", F.lag(value).over(in_day))
        .withColumn("_pos", F.row_number().over(in_day))
        .withColumn("_day_last", F.last(value).over(whole_day))
    )


def carried_over(day_ends: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """(keys, day, carry): the last value of the previous day with rows, from one row per (keys, day)."""
    return day_ends.select(*keys, DAY, F.lag("_day_last").over(Window.partitionBy(*keys).orderBy(DAY)).alias("_carry"))


def delta_of_steps(rows: DataFrame, carry: DataFrame, value: str, out: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """``value`` minus the one before it, which for the first row of a day is what the day before carries over."""
    joined = rows.join(carry, on=[*keys, DAY], how="left")
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(out, F.col(value) - prev).drop("_prev", "_pos", "_day_last", "_carry")


def change_over(
    df: DataFrame,
    value: str,
    out: str,
    hours: int = 24,
    keys: Sequence[str] = KEYS,
    time: str = "time",
) -> DataFrame:
    """``value`` minus the greatest non-NULL ``value`` of the same keys exactly ``hours`` earlier.

    Wall-clock arithmetic on ``timestamp_ntz``.  NULL if there is no such
    earlier row or the own value is NULL.  Expressed as an equi-join on
    (keys, shifted time), so nothing is ordered over a whole series.
    """
    shift = F.make_dt_interval(hours=F.lit(hours))
    earlier = (
        df.where(F.col(value).isNotNull() & F.col(time).isNotNull())
        .groupBy(*keys, time)
        .agg(F.max(value).alias("_earlier"))
        .select(*keys, (F.col(time) + shift).alias(time), "_earlier")
    )
    joined = df.join(earlier, on=[*keys, time], how="left")
    return joined.withColumn(out, F.col(value) - F.col("_earlier")).drop("_earlier")


FACT_COLUMNS = ["site_id", "time", *FACT_MEASURES, "surface_pressure_delta", "thresholds_id"]


def hourly_facts(weather_docs: DataFrame, aq_docs: DataFrame, keys: Sequence[str] = KEYS, partial: bool = False) -> DataFrame:
    """The fact table: newest hours of both feeds aligned on time, with the pressure delta.

    ``surface_pressure_delta`` is pressure minus that of the previous fact of
    the same site, equal times ordered by the other measures in column order, then
    by pressure.  Every fact carries the constant thresholds key.  With
    ``partial``, documents that lack a measure list count too.
    """
    weather = newest_hours(weather_docs, WEATHER, keys, keep_day=True, partial=partial)
    return facts_of_hours(weather, newest_hours(aq_docs, AIR_QUALITY, keys, keep_day=True, partial=partial), keys)


def facts_of_hours(weather: DataFrame, aq: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The fact table from both feeds' newest hours, which carry their ``_day``."""
    aligned = align_feeds(weather, aq, keys, on_day=True)
    return tag_facts(previous_delta(aligned, "surface_pressure", TIE_BREAK, "surface_pressure_delta", keys), keys)


def facts_in_celsius(weather_docs: DataFrame, aq_docs: DataFrame) -> DataFrame:
    """The fact table with both temperatures in °C, whatever unit a document delivers.

    A value counts as Fahrenheit if its own document gives the unit ``°F`` for that measure.  The order of
    facts with equal times, and so the pressure delta, is that of the values as delivered.
    """
    temperatures = ("temperature_2m", "apparent_temperature")
    flags = {m: f"_{m}_in_fahrenheit" for m in temperatures}
    flagged = weather_docs.withColumns({flag: F.col("hourly_units")[m].eqNullSafe("°F") for m, flag in flags.items()})
    weather = newest_hours(flagged, WEATHER, keep_day=True, carry=list(flags.values()))
    aligned = align_feeds(weather, newest_hours(aq_docs, AIR_QUALITY, keep_day=True), on_day=True, carry=list(flags.values()))
    facts = previous_delta(aligned, "surface_pressure", TIE_BREAK, "surface_pressure_delta")
    return tag_facts(facts.withColumns({m: F.when(F.col(flag), (F.col(m) - 32) * 5 / 9).otherwise(F.col(m)) for m, flag in flags.items()}))


def optimum_spells(weather_docs: DataFrame, aq_docs: DataFrame) -> DataFrame:
    """Unbroken runs of hours at a KPI's full score, per site and KPI.

    An hour counts if all facts of its site and time have a value on the KPI's peak.  Apparent temperatures in °F are
    compared with the peak in °F, and the pressure slope is the change over 24 hours.  A run has a row for each hour at
    most, so a site's runs are as long as its calendar.
    """
    flagged = weather_docs.withColumn("_in_fahrenheit", F.col("hourly_units")["apparent_temperature"].eqNullSafe("°F"))
    weather = newest_hours(flagged, WEATHER, keep_day=True, carry=["_in_fahrenheit"])
    facts = materialize(align_feeds(weather, newest_hours(aq_docs, AIR_QUALITY, keep_day=True), on_day=True, carry=["_in_fahrenheit"]))
    facts = change_over(facts, "surface_pressure", "surface_pressure_slope")

    def on_peak(kpi: Kpi) -> Column:
        name = "surface_pressure_slope" if kpi.metric == "surface_pressure_delta" else kpi.metric
        bound = lambda x: F.when(F.col("_in_fahrenheit"), x * 9 / 5 + 32).otherwise(float(x)) if name == "apparent_temperature" else F.lit(x)
        inside = F.col(name).isNotNull()
        inside = inside & (F.col(name) >= bound(kpi.rise[1])) if kpi.rise else inside
        inside = inside & (F.col(name) <= bound(kpi.fall[0])) if kpi.fall else inside
        return F.bool_and(F.coalesce(inside, F.lit(False))).alias(name)

    scored = facts.groupBy("site_id", "time").agg(*(on_peak(x) for x in KPIS))
    names = [x for x in scored.columns if x not in ("site_id", "time")]
    hours = scored.unpivot(["site_id", "time"], names, "kpi", "full").where("full")
    # hours of one run are as far apart as their numbers
    number = F.row_number().over(Window.partitionBy("site_id", "kpi", F.minute("time")).orderBy("time"))
    runs = hours.withColumn("_run", F.col("time") - F.make_dt_interval(hours=number)).groupBy("site_id", "kpi", "_run")
    return runs.agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("hours")).drop("_run")


def facts_across_layouts(old_hours: DataFrame, weather_docs: DataFrame, aq_docs: DataFrame) -> DataFrame:
    """The fact table from weather hours stored partly with their version on each row and partly as documents.

    Old rows count if their file still has a document; the version in its name beats the stored one.  Files
    without old rows give the hours of their documents.
    """
    files = with_version(weather_docs.select("_source_file").distinct(), WEATHER)
    old = with_site_from_path(resolve_version(old_hours, files))
    new_docs = weather_docs.join(old_hours.select("_source_file").distinct(), "_source_file", "left_anti")
    new = versioned_hours(first_landing(new_docs), WEATHER)
    weather = newest_per_day(new.unionByName(old.select(*new.columns)), keep_day=True)
    return facts_of_hours(weather, newest_hours(aq_docs, AIR_QUALITY, keep_day=True))


def tag_facts(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fix the fact column order and add the constant thresholds key."""
    return df.select(*keys, "time", *FACT_MEASURES, "surface_pressure_delta", F.lit(THRESHOLDS_ID).alias("thresholds_id"))
