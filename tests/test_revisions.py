"""Merges by changed days equal a full recompute, whatever arrives in which order."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from hourwise.operators import series
from hourwise.plans.folders import FolderRun
from hourwise.plans.revisions import correct_facts, documents_table, drop_overwritten, merge_revisions, read_facts, read_newest, refresh_changed_days, store_documents
from hourwise.plans.warehouse import Warehouse
from hourwise.specs import AIR_QUALITY, WEATHER

T = dt.datetime


def feed_schema(spec):
    lists = ",".join(f"{m}:array<{t.simpleString()}>" for m, t in spec.measures)
    return f"_source_file string, site_id bigint, hourly struct<time:array<string>,{lists}>, file_modified_at timestamp_ntz"


def document(spec, path, site, start, hours, landed, value=1):
    times = [(start + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M") for i in range(hours)]
    lists = [[float(value + i) if t.simpleString() == "double" else value for i in range(hours)] for _, t in spec.measures]
    return (path, site, (times, *lists), landed)


def same(got, want):
    return got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="merge-"))


def test_a_day_becomes_empty_when_an_earlier_landing_without_it_arrives(spark):
    path = "s/weather_2026-01-03_00-00-00.json"
    later = document(WEATHER, path, 1, T(2026, 1, 2), 1, T(2026, 1, 5))
    earlier = document(WEATHER, path, 1, T(2026, 1, 1), 1, T(2026, 1, 4))
    wh = warehouse(spark)
    for row in (later, earlier):
        merge_revisions(wh, spark.createDataFrame([row], feed_schema(WEATHER)))
    assert [r.time for r in read_newest(wh).collect()] == [T(2026, 1, 1)]
    assert same(read_newest(wh), series.newest_hours(spark.createDataFrame([later, earlier], feed_schema(WEATHER)), WEATHER))


def test_a_late_file_repairs_the_next_fact_after_a_gap(spark):
    def docs(spec, prefix, rows):
        return spark.createDataFrame([document(spec, f"s/{prefix}_{name}.json", 1, *rest) for name, *rest in rows], feed_schema(spec))

    first = [("2026-01-01_00-00-00", T(2026, 1, 1), 2, T(2026, 1, 1), 1000), ("2026-01-09_00-00-00", T(2026, 1, 9), 2, T(2026, 1, 9), 1000)]
    late = [("2026-01-02_00-00-00", T(2026, 1, 1), 1, T(2026, 1, 10), 990)]  # takes an hour away from 1 January
    wh = warehouse(spark)
    refresh_changed_days(wh, docs(WEATHER, "weather", first), docs(AIR_QUALITY, "aq", first))
    before = {r.time: r.surface_pressure_delta for r in read_facts(wh).collect()}
    assert before == {T(2026, 1, 1): None, T(2026, 1, 1, 1): 1.0, T(2026, 1, 9): -1.0, T(2026, 1, 9, 1): 1.0}
    changed = refresh_changed_days(wh, docs(WEATHER, "weather", late), docs(AIR_QUALITY, "aq", []))
    assert {r[1].day for r in changed.collect()} == {1, 9}
    after = {r.time: r.surface_pressure_delta for r in read_facts(wh).collect()}
    assert after == {T(2026, 1, 1): None, T(2026, 1, 9): 10.0, T(2026, 1, 9, 1): 1.0}


def test_merged_days_equal_a_full_recompute_in_any_order(spark, data_root):
    weather, aq = (spark.read.parquet(os.path.join(data_root, "odd", f"{x}_docs.parquet")) for x in ("weather", "aq"))
    # cut by a hash: paths that landed again and copies arrive out of order, the feeds apart from each other
    cut = F.abs(F.xxhash64("_source_file", "file_modified_at")) % 2
    wh = warehouse(spark)
    for i, j in ((1, 0), (0, 1), (0, 1)):
        refresh_changed_days(wh, weather.where(cut == i), aq.where(cut == j))
    assert same(read_newest(wh), series.newest_hours(weather, WEATHER))
    assert same(read_newest(wh, AIR_QUALITY), series.newest_hours(aq, AIR_QUALITY))
    assert same(read_facts(wh), series.hourly_facts(weather, aq))


def test_corrected_facts_equal_a_full_recompute(spark, data_root):
    docs = [spark.read.parquet(os.path.join(data_root, "odd", f"{x}_docs.parquet")) for x in ("weather", "aq")]
    wh = warehouse(spark)
    run, feeds = FolderRun(wh), (WEATHER, AIR_QUALITY)
    for spec, rows in zip(feeds, docs):
        # some files land again, with a time that can't be read in place of their first one
        again = rows.where(F.crc32("_source_file") % 5 == 0).withColumn("file_modified_at", F.col("file_modified_at") + F.make_dt_interval(days=F.lit(400)))
        times = F.when(F.size("hourly.time") > 1, F.concat(F.array(F.lit("lost")), F.slice("hourly.time", 2, 1000))).otherwise(F.col("hourly.time"))
        store_documents(run, rows.unionByName(again.withColumn("hourly", F.col("hourly").withField("time", times))), spec)
    stored = lambda: [run.read(documents_table(x)).drop("_landed") for x in feeds]
    old = spark.read.parquet(wh.snapshot(series.hourly_facts(*stored()), "facts"))
    days = [drop_overwritten(run, x) for x in feeds]
    before, after = correct_facts(wh, "facts", old, *stored(), days[0].union(days[1]).distinct())
    want = series.hourly_facts(*stored())
    assert same(wh.read("facts"), want) and not same(old, want)
    assert same(old.exceptAll(before).unionAll(after), want)


def test_few_days_are_found_without_moving_all_documents(spark):
    docs = spark.createDataFrame([document(WEATHER, f"s/weather_2026-01-0{i}_00-00-00.json", 1, T(2026, 1, i), 2, T(2026, 1, i)) for i in (1, 2)], feed_schema(WEATHER))
    hours = series.newest_hours(docs, WEATHER, within=spark.createDataFrame([(1, dt.date(2026, 1, 2))], "site_id long, _day date"))
    assert {r.time for r in hours.collect()} == {T(2026, 1, 2), T(2026, 1, 2, 1)}
    assert "BroadcastHashJoin" in hours._jdf.queryExecution().executedPlan().toString()


def test_zeros_are_stored_without_a_sign_and_copies_once(spark):
    row = document(WEATHER, "s/weather_2026-01-01_00-00-00.json", 1, T(2026, 1, 1), 1, T(2026, 1, 1))
    docs = spark.createDataFrame([row, row], feed_schema(WEATHER))
    docs = docs.withColumn("hourly", F.col("hourly").withField("temperature_2m", F.array(F.lit(-0.0))))
    wh = warehouse(spark)
    for rows in (docs.limit(1), docs):  # alone, then among copies
        merge_revisions(wh, rows)
        assert [str(r.temperature_2m) for r in read_newest(wh).collect()] == ["0.0"]


def test_documents_are_stored_without_being_moved(spark):
    rows = [document(WEATHER, f"s/weather_2026-01-0{i}_00-00-00.json", i, T(2026, 1, i), 1, T(2026, 1, i)) for i in range(1, 9)]
    docs = spark.createDataFrame(rows, feed_schema(WEATHER)).repartition(4, "site_id").withColumn("task", F.spark_partition_id()).localCheckpoint()
    stored = store_documents(FolderRun(warehouse(spark)), docs, WEATHER).withColumn("file", F.input_file_name())
    assert stored.select("task").distinct().count() > 1
    assert stored.groupBy("file").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()


def test_changes_are_seen_only_once_published(spark):
    wh = warehouse(spark)
    rows = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 2)), (3, None)], "id int, day date")
    run = FolderRun(wh)
    run.append("t", rows, "day")
    assert run.read("t").count() == 3 and not FolderRun(wh).exists("t")
    run.publish()
    run = FolderRun(wh)
    run.replace("t", rows.limit(0), "day", run.days("t") - {None})
    assert FolderRun(wh).read("t").count() == 3
    run.publish()
    assert [r.id for r in FolderRun(wh).read("t").collect()] == [3]
    run.replace("t", rows.limit(0), "day", [None])
    assert run.read("t").columns == ["id", "day"] and run.read("t").isEmpty()
