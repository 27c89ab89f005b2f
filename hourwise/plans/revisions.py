"""Merging newly landed documents into stored gold tables, day by day.

A file can land days late, replace past days, and take hours away from them.  A merge therefore finds the
site-days that its documents can change, decides only these anew, and passes them on: the facts of the same
site-days are rebuilt, and where the last fact of a day changes, so does the pressure delta of the next fact, however
much later that is.  All tables are published together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.operators import audits, normalize, series
from hourwise.operators.versions import DAY, VERSION
from hourwise.plans.folders import FolderRun
from hourwise.plans.warehouse import Warehouse, materialize, saved, setting
from hourwise.specs import AIR_QUALITY, FACT_MEASURES, WEATHER, FeedSpec

SITE_DAY = ("site_id", DAY)
FACTS, FACT_ENDS = "gold_facts_by_day", "gold_fact_ends"
_DELTA = "surface_pressure_delta"


def documents_table(spec: FeedSpec) -> str:
    """Every landed document, by landing month."""
    return f"silver_{spec.name}_documents"


def archive_table(spec: FeedSpec) -> str:
    """Documents that newer ones have replaced on all their days, by landing month."""
    return f"archive_{spec.name}_documents"


def newest_table(spec: FeedSpec) -> str:
    """The newest hours of a feed, by measurement day."""
    return f"gold_newest_{spec.name}"


def _same_day(a: DataFrame, b: DataFrame) -> Column:
    return (a["site_id"] == b["site_id"]) & a[DAY].eqNullSafe(b[DAY])


def _days(site_days: DataFrame, column: str = DAY) -> list:
    """The distinct days, which are as many as the calendar has at most."""
    return [r[0] for r in site_days.select(column).distinct().collect()]


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def merge_documents(run: FolderRun, batch_docs: DataFrame, spec: FeedSpec, prefixes: Sequence[str] | None = None) -> DataFrame:
    """Merge landed documents into a feed's newest hours; returns the (site, day) pairs that may have changed.

    Every document stays stored.  What a document covers is also kept in narrow rows, once by the
    month of its version, to find all landings of a path, and once by measured month, to find its rivals.  Each lookup
    opens only the months it needs.  Files without a version never win a day, so they have no narrow rows.

    A path that lands again earlier than its known landing is decided anew on all days that either landing covers.
    Merging the same documents twice changes nothing.
    """
    issued, covered, newest = f"silver_{spec.name}_issues", f"silver_{spec.name}_rivals", newest_table(spec)
    documents, landed = documents_table(spec), store_documents(run, batch_docs, spec)
    versioned = normalize.with_version(landed, spec, prefixes=prefixes).where(F.col(VERSION).isNotNull())
    rows = materialize(series.landed_days(versioned, spec).withColumns({"_issued": _month(VERSION), "_covered": _month(DAY)}))
    run.append(issued, rows, "_issued", by_day=True)
    run.append(covered, rows.where("_hours"), "_covered", by_day=True)

    same_paths = run.read(issued, _days(rows, "_issued")).join(rows.select("_source_file").distinct(), "_source_file", "left_semi")
    touched = materialize(same_paths.where("_hours").select(*SITE_DAY).distinct())
    touched_days = _days(touched)

    on_touched = run.read(covered, {x and x.replace(day=1) for x in touched_days})
    rivals = materialize(on_touched.join(touched, _same_day(on_touched, touched), "left_semi"))
    landings = run.read(issued, _days(rivals, "_issued")).groupBy("_source_file").agg(F.min(series.LANDED).alias("_first"))
    counted = rivals.join(landings, "_source_file").where(F.col(series.LANDED) == F.col("_first")).drop("_first")
    won = series.files_of_newest_days(counted)
    won_days = materialize(won.groupBy("_source_file", series.LANDED).agg(F.collect_set(F.struct(*SITE_DAY)).alias("_won")))

    months = _days(won_days.select(_month(series.LANDED).alias("_landed")), "_landed")
    stored = run.read(documents, months)
    if run.exists(archive_table(spec)):  # a day can fall back to an archived file
        stored = stored.unionByName(run.read(archive_table(spec), months))
    stored = stored.drop("_landed")
    winners = _without_copies(stored).join(won_days, ["_source_file", series.LANDED])
    hours = normalize.hourly_rows(normalize.with_version(winners, spec, prefixes=prefixes), spec, keep=["_source_file", "site_id", VERSION, "_won"])
    out = ["_source_file", "site_id", "time", *spec.measure_names, VERSION, DAY]
    unsigned = {m: F.when(F.col(m) == 0, F.lit(0).cast(kind)).otherwise(F.col(m)) for m, kind in spec.measures}  # -0.0 is stored as 0.0
    fresh = hours.withColumns({DAY: F.to_date("time"), **unsigned}).where(F.array_contains("_won", F.struct(*SITE_DAY))).select(*out)
    if run.exists(newest):
        before = run.read(newest, touched_days)
        fresh = fresh.unionByName(before.join(touched, _same_day(before, touched), "left_anti"))
    run.replace(newest, fresh, DAY, touched_days)
    return touched


def _without_copies(docs: DataFrame) -> DataFrame:
    """``docs.distinct()`` for documents of which few share their path and landing: only these are compared as a whole.

    All others move later with no more than the columns that are read then, or not at all.
    """
    landing = ["_source_file", series.LANDED]
    repeated = saved(docs.groupBy(*landing).count().where("count > 1").drop("count"))
    return docs.join(repeated, landing, "left_anti").unionByName(docs.join(repeated, landing, "left_semi").distinct())


def merge_facts(run: FolderRun, touched: DataFrame) -> DataFrame:
    """Rebuild the facts of the given site-days from the newest hours; returns the site-days that were written.

    ``gold_fact_ends`` has the last pressure of each site-day.  Comparing what the days carry over before and after
    shows which later day starts with a delta that is no longer right.

    Hours move once, by site and day, which serves the join of the feeds and the order within a day.  Only the first
    fact of a day meets what the day before carries over.
    """
    touched = touched.where(F.col(DAY).isNotNull())
    days = _days(touched)
    of_touched = lambda rows: rows.join(touched, list(SITE_DAY), "left_semi").repartition(*SITE_DAY)
    in_steps = lambda rows: materialize(series.steps_within_days(rows.select(*SITE_DAY, *measures), "surface_pressure", series.TIE_BREAK))
    measures = ["time", *FACT_MEASURES]
    weather, aq = (of_touched(run.read(newest_table(x), days)) for x in (WEATHER, AIR_QUALITY))
    with setting(run.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):  # else the join moves them again, by time
        steps = in_steps(series.align_feeds(weather, aq, on_day=True))

    ends_now = steps.where("_pos = 1").select(*SITE_DAY, "_day_last")
    known = run.exists(FACTS)
    sites = touched.select("site_id").distinct()
    ends = run.read(FACT_ENDS).join(sites, "site_id", "left_semi") if known else ends_now.limit(0)
    ends_after = ends.join(touched, list(SITE_DAY), "left_anti").unionByName(ends_now)
    carry = materialize(series.carried_over(ends_after))
    old = series.carried_over(ends).withColumnRenamed("_carry", "_old")
    moved = carry.join(old, list(SITE_DAY)).where(~F.col("_carry").eqNullSafe(F.col("_old"))).select(*SITE_DAY)
    changed = materialize(touched.union(moved).distinct())
    changed_days = _days(changed)

    if known:
        stored = run.read(FACTS, changed_days)
        later = saved(moved.join(touched, list(SITE_DAY), "left_anti"))
        steps = steps.unionByName(in_steps(stored.join(later, list(SITE_DAY), "left_semi")))
    firsts = series.delta_of_steps(steps.where("_pos = 1"), carry, "surface_pressure", _DELTA)
    others = steps.where("_pos > 1").withColumn(_DELTA, F.col("surface_pressure") - F.col("_prev"))
    facts = firsts.select(*SITE_DAY, *measures, _DELTA).unionByName(others.select(*SITE_DAY, *measures, _DELTA))
    if known:
        facts = facts.unionByName(stored.join(changed, list(SITE_DAY), "left_anti"))
        others = run.read(FACT_ENDS, days)
        ends_now = ends_now.unionByName(others.join(touched, list(SITE_DAY), "left_anti"))
    run.replace(FACTS, facts, DAY, changed_days)
    run.replace(FACT_ENDS, ends_now, DAY, days)
    return changed


def store_documents(run: FolderRun, docs: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add landed documents to the live table of their feed.  They have few landing months, so they aren't moved."""
    return run.append(documents_table(spec), docs.withColumn("_landed", _month(series.LANDED)), "_landed", by_day=True)


def archive_superseded(run: FolderRun, spec: FeedSpec) -> DataFrame:
    """Move documents that newer ones have replaced on all their days to the archive; returns a row for each file.

    All landings of a file move, so that no later one can take the place of the first.  Facts stay as they are.  Only
    landing months with such documents are written anew, and readers see the live table and the archive change together.
    """
    documents = documents_table(spec)
    files = materialize(audits.superseded_files(run.read(documents).drop("_landed"), spec))
    paths = files.select("_source_file", F.lit(True).alias("_archived")).hint("shuffle_hash")  # documents aren't sorted
    months = _days(run.read(documents).select("_source_file", "_landed").join(paths, "_source_file"), "_landed")
    stored = run.read(documents, months)
    marked = stored.join(paths, "_source_file", "left").select(*stored.columns, "_archived")
    run.divide(documents, archive_table(spec), marked, "_archived", "_landed", months)
    return files


def drop_overwritten(run: FolderRun, spec: FeedSpec) -> DataFrame:
    """Keep only the latest content of files that landed again; returns the site-days that any of their contents covers.

    Only months with older content are written anew.  Files that landed again are few, so no documents are shuffled.
    """
    documents = documents_table(spec)
    landings = run.read(documents).groupBy("_source_file").agg(F.min(series.LANDED).alias("_first"), F.max(series.LANDED).alias("_last"))
    latest = saved(landings.where("_first < _last").select("_source_file", "_last"))
    is_old = F.coalesce(F.col(series.LANDED) < F.col("_last"), F.lit(False))
    again = run.read(documents).join(latest, "_source_file").select("site_id", "_landed", is_old.alias("_old"), F.explode_outer(normalize.dated_days(spec)).alias(DAY))
    covered = saved(again.distinct())
    months = _days(covered.where("_old"), "_landed")
    stored = run.read(documents, months)
    run.replace(documents, stored.join(latest, "_source_file", "left").where(~is_old).select(*stored.columns), "_landed", months, by_day=True)
    return covered.where(F.col(DAY).isNotNull()).select(*SITE_DAY).distinct()


def correct_facts(warehouse: Warehouse, table: str, old: DataFrame, weather_docs: DataFrame, aq_docs: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring the stored facts ``old`` to the given documents, which differ from the former ones on ``touched`` site-days only.

    Returns the facts before and after on all site-days that may have changed.  Besides the touched ones, these are the
    next ones with facts, whose first pressure delta looks back.  The days with facts around them give the pressures.
    """
    touched = saved(touched)
    dated = old.withColumn(DAY, F.to_date("time"))
    known = dated.select(*SITE_DAY).distinct().withColumn("_touched", F.lit(False)).unionByName(touched.withColumn("_touched", F.lit(True)))
    of_site = Window.partitionBy("site_id").orderBy(DAY)
    days = known.groupBy(*SITE_DAY).agg(F.max("_touched").alias("_touched"))
    days = days.withColumns({"_after": F.lag("_touched", 1, False).over(of_site), "_before": F.lead("_touched", 1, False).over(of_site)})
    near = saved(days.where("_touched OR _after OR _before"))
    changed = near.where("_touched OR _after").select(*SITE_DAY)

    fresh = series.align_feeds(*(series.newest_hours(docs, spec, keep_day=True, within=touched) for docs, spec in ((weather_docs, WEATHER), (aq_docs, AIR_QUALITY))), on_day=True)
    around = dated.join(near.where("NOT _touched").select(*SITE_DAY), list(SITE_DAY), "left_semi")
    facts = materialize(fresh.unionByName(around.select(*fresh.columns)))
    facts = series.previous_delta(facts, "surface_pressure", series.TIE_BREAK, _DELTA).join(changed, list(SITE_DAY), "left_semi")
    after = materialize(series.tag_facts(facts))
    unchanged = dated.join(changed, list(SITE_DAY), "left_anti").select(*old.columns)
    warehouse.snapshot(unchanged.unionByName(after), table)
    return dated.join(changed, list(SITE_DAY), "left_semi").select(*old.columns), after


def merge_revisions(warehouse: Warehouse, batch_docs: DataFrame, spec: FeedSpec = WEATHER, prefixes: Sequence[str] | None = None) -> None:
    """Merge one arrival batch into the stored newest hours of a feed."""
    run = FolderRun(warehouse)
    merge_documents(run, batch_docs, spec, prefixes)
    run.publish()


def read_newest(warehouse: Warehouse, spec: FeedSpec = WEATHER) -> DataFrame:
    """The stored newest hours of a feed."""
    return FolderRun(warehouse).read(newest_table(spec)).drop(DAY)


def refresh_changed_days(warehouse: Warehouse, weather_docs: DataFrame, aq_docs: DataFrame) -> DataFrame:
    """Merge newly landed documents of both feeds into the stored facts; returns the site-days that were written."""
    run = FolderRun(warehouse)
    touched = merge_documents(run, weather_docs, WEATHER).union(merge_documents(run, aq_docs, AIR_QUALITY)).distinct()
    changed = merge_facts(run, touched)
    run.publish()
    return changed


def read_facts(warehouse: Warehouse) -> DataFrame:
    """The fact table that ``refresh_changed_days`` keeps."""
    return series.tag_facts(FolderRun(warehouse).read(FACTS))
