"""Hours accounted for, backfills, forecasts and archives, on hand-written documents."""

import datetime as dt
import os
import tempfile

import pytest

from hourwise.jobs import facts
from hourwise.operators import accounting, audits, forecasts, series
from hourwise.plans.folders import FolderRun
from hourwise.plans.revisions import archive_superseded, archive_table, documents_table, merge_revisions, read_newest, store_documents
from hourwise.plans.warehouse import Warehouse
from hourwise.specs import AIR_QUALITY, WEATHER
from tests.test_revisions import document, feed_schema, same

T = dt.datetime


def weather(spark, *rows):
    return spark.createDataFrame([document(WEATHER, *x) for x in rows], feed_schema(WEATHER))


def test_every_hour_has_one_fate(spark):
    day, landed = T(2026, 1, 1), T(2026, 1, 2)
    broken = document(WEATHER, "s/weather_2026-01-01_09-00-00.json", 1, day, 2, landed)
    times, *lists = broken[2]
    unread = (broken[0], 1, (["2026-01-01T00:00", "soon"], *lists), landed)
    lost = ("s/weather_2026-01-01_08-00-00.json", 1, None, landed)
    docs = weather(
        spark,
        ("s/weather_old.json", 1, day, 3, landed),
        ("s/weather_2026-01-01_00-00-00.json", 1, day, 4, landed),
        ("s/weather_2026-01-02_00-00-00.json", 1, day + dt.timedelta(days=1), 5, landed),
        ("s/weather_2026-01-02_00-00-00.json", 1, day + dt.timedelta(days=1), 20, T(2026, 1, 9)),
    ).union(spark.createDataFrame([unread, lost], feed_schema(WEATHER)))
    aq = spark.createDataFrame([document(AIR_QUALITY, "s/aq_2026-01-02_00-00-00.json", 1, day + dt.timedelta(days=1), 2, landed), document(AIR_QUALITY, "s/aq_2026-01-02_00-00-00.json", 2, day, 2, landed)], feed_schema(AIR_QUALITY))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in accounting.hour_fates(docs, aq).collect()}
    # files, without hours, hours, unversioned, untimed, superseded, unmatched, in facts
    assert found == {("weather", 1): (5, 1, 14, 3, 1, 4, 4, 2), ("aq", 1): (1, 0, 2, 0, 0, 0, 0, 2), ("aq", 2): (1, 0, 2, 0, 0, 0, 2, 0)}


def test_hours_of_one_feed_only_are_unmatched(spark, tmp_path):
    hours = [("weather", WEATHER, 3), ("aq", AIR_QUALITY, 1)]
    for name, spec, count in hours:
        row = document(spec, f"s/{name}_2026-01-01_00-00-00.json", 1, T(2026, 1, 1), count, T(2026, 1, 1))
        spark.createDataFrame([row], feed_schema(spec)).write.parquet(str(tmp_path / f"{name}_docs.parquet"))
    found = facts.unmatched_feed_hours(spark, str(tmp_path)).collect()
    assert sorted((r.time.hour, r.feed, r.rows) for r in found) == [(1, "weather", 1), (2, "weather", 1)]


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York"])
def test_backfills_skip_hours_that_clocks_skip(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = lambda *days: [T(2026, m, d, h) for m, d in days for h in range(24)]
        given = [(1, t) for t in hours((3, 28), (3, 29), (3, 30)) if t != T(2026, 3, 29, 2)]  # clocks go from 2 to 3
        given += [(2, t) for t in hours((3, 28), (3, 29), (3, 30)) if t != T(2026, 3, 29, 2)]
        given += [(3, t) for t in hours((1, 29), (2, 3))] + [(3, T(2026, 2, 1, 5)), (3, T(2026, 2, 1, 6, 30)), (9, T(2026, 1, 1))]
        given += [(4, None), (3, None)]
        sites = [(1, 1.0, 2.0, "Europe/Berlin"), (2, 1.0, 2.0, "Mars/Base"), (3, None, None, None), (4, 0.0, 0.0, "UTC")]
        sites = spark.createDataFrame(sites, "site_id long, latitude double, longitude double, timezone string")
        found = accounting.backfill_requests(spark.createDataFrame(given, "site_id long, time timestamp_ntz"), sites)
        assert {(r.site_id, str(r.start_date), str(r.end_date), r.days, r.missing_hours) for r in found.collect()} == {
            (2, "2026-03-29", "2026-03-29", 1, 1),
            (3, "2026-01-30", "2026-02-02", 4, 95),
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_forecasts_meet_later_records_at_the_same_instant(spark):
    schema = feed_schema(WEATHER) + ", utc_offset_seconds long"
    rows = [
        # 10:00 at five hours behind UTC is 15:00 UTC; forecast 14.5 hours before
        (*document(WEATHER, "s/weather_2026-01-01_00-30-00.json", 1, T(2026, 1, 1, 10), 1, T(2026, 1, 1), 10), -18000),
        (*document(WEATHER, "s/weather_2026-01-01_15-00-00.json", 1, T(2026, 1, 1, 15), 1, T(2026, 1, 1), 40), 0),  # at the instant: a forecast
        (*document(WEATHER, "s/weather_2026-01-01_16-00-00.json", 1, T(2026, 1, 1, 15), 1, T(2026, 1, 2), 99), 0),  # an older record
        (*document(WEATHER, "s/weather_2026-01-01_17-00-00.json", 1, T(2026, 1, 1, 15), 1, T(2026, 1, 2), 20), 0),
        (*document(WEATHER, "s/retry_weather_2026-01-01_17-00-00.json", 1, T(2026, 1, 1, 16), 1, T(2026, 1, 2), 30), 3600),  # a tie
        (*document(WEATHER, "s/weather_2026-01-01_12-00-00.json", 1, T(2026, 1, 5), 1, T(2026, 1, 2), 30), 0),  # no record yet
        (*document(WEATHER, "s/weather_2026-01-01_11-00-00.json", 1, T(2026, 1, 1, 15), 1, T(2026, 1, 2), 30), None),
    ]
    nothing = (rows[0][2][0], [None], *rows[0][2][2:])
    rows.append(("s/weather_2026-01-01_00-20-00.json", 1, nothing, T(2026, 1, 1), -18000))
    found = forecasts.forecast_accuracy(spark.createDataFrame(rows, schema)).collect()
    assert {(r.lead_hours, r.forecasts, r.temperature_2m_bias, r.temperature_2m_mae, r.surface_pressure_bias) for r in found} == {(14, 2, -15.0, 15.0, -15.0), (0, 1, 15.0, 15.0, 15.0)}


def test_archived_files_leave_facts_as_they_are(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "weather_docs.parquet"))
    run = FolderRun(Warehouse(spark, tempfile.mkdtemp(prefix="archive-")))
    store_documents(run, docs, WEATHER)
    gone = archive_superseded(run, WEATHER)
    live, archive = (run.read(x(WEATHER)).drop("_landed") for x in (documents_table, archive_table))
    assert not gone.isEmpty() and archive.select("_source_file").distinct().count() == gone.count()
    assert same(live.union(archive), docs)
    assert same(series.newest_hours(live, WEATHER), series.newest_hours(docs, WEATHER))


def test_only_files_beaten_on_every_day_are_superseded(spark):
    day, landed = T(2026, 1, 1), T(2026, 1, 5)
    docs = weather(
        spark,
        ("s/weather_2026-01-01_00-00-00.json", 1, day, 48, landed),  # still wins its second day
        ("s/weather_2026-01-01_06-00-00.json", 1, day, 24, landed),
        ("s/weather_2026-01-01_12-00-00.json", 1, day, 3, landed),
        ("s/retry_weather_2026-01-01_12-00-00.json", 1, day, 3, landed),
        ("s/weather_old.json", 1, day, 24, landed),
    )
    found = audits.superseded_files(docs, WEATHER).collect()
    assert [(r._source_file, r.days, r.hours) for r in found] == [("s/weather_2026-01-01_06-00-00.json", 1, 24)]


def test_a_day_can_fall_back_to_an_archived_file(spark):
    day = T(2026, 1, 1)
    old = ("s/weather_2026-01-01_00-00-00.json", 1, day, 2, T(2026, 1, 1))
    path = "s/weather_2026-01-02_00-00-00.json"
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="archive-"))
    merge_revisions(wh, weather(spark, old, (path, 1, day, 1, T(2026, 1, 9))))
    run = FolderRun(wh)
    assert archive_superseded(run, WEATHER).count() == 1
    run.publish()
    merge_revisions(wh, weather(spark, (path, 1, day + dt.timedelta(days=1), 1, T(2026, 1, 3))))  # its first landing, without that day
    assert sorted(r.time for r in read_newest(wh).collect()) == [day, day + dt.timedelta(hours=1), day + dt.timedelta(days=1)]
