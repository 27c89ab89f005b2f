"""What was requested, what came undeclared and when conditions were good, on hand-written rows."""

import datetime as dt

import pytest

from hourwise.jobs import audits as jobs
from hourwise.operators import audits, series
from hourwise.specs import AIR_QUALITY, WEATHER
from tests.test_revisions import document, feed_schema

T = dt.datetime


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Berlin"])
def test_documents_are_compared_with_their_request(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        schema = feed_schema(WEATHER) + ", latitude double, longitude double, timezone string, utc_offset_seconds long, hourly_units struct<temperature_2m:string>"

        def row(name, start, offset, site=1, latitude=50.05, zone="Europe/Berlin", unit="°C"):
            return (*document(WEATHER, name, site, start, 1, T(2026, 1, 1)), latitude, 10.0, zone, offset, (unit,))

        winter, gap, twice = T(2026, 1, 1), T(2026, 3, 29, 2), T(2025, 10, 26, 2)
        rows = [
            row("good", winter, 3600), row("far", winter, 3600, latitude=50.2), row("zone", winter, 3600, zone="GMT+1"), row("offset", winter, 7200),
            row("unit", winter, 3600, unit="°F"), row("gap1", gap, 3600), row("gap2", gap, 7200), row("gap3", gap, 0), row("twice1", twice, 3600), row("twice2", twice, 7200),
            row("after", T(2026, 3, 29, 3), 3600), row("unknown", winter, 0, site=2), row("nowhere", winter, 0, site=3), row("missing", winter, None, latitude=None, unit=None),
        ]
        sites = [(1, 50.0, 10.0, "Europe/Berlin", "celsius"), (2, 50.0, 10.0, "Mars/Base", "celsius")]
        sites = spark.createDataFrame(sites, "site_id long, latitude double, longitude double, timezone string, temperature_unit string")
        found = audits.request_mismatches(spark.createDataFrame(rows, schema), sites, WEATHER).collect()
        assert {r._source_file: tuple(r)[3:] for r in found} == {
            "far": (True, False, False, False), "zone": (False, True, False, False), "offset": (False, False, True, False), "unit": (False, False, False, True),
            "gap3": (False, False, True, False), "after": (False, False, True, False), "unknown": (False, True, None, False),
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_spells_are_unbroken_runs_on_the_peak(spark):
    start, landed = T(2026, 1, 1), T(2026, 1, 1)

    def row(site, values, unit):
        _, _, lists, _ = document(WEATHER, "", site, start, len(values), landed)
        lists = [lists[0], *([0] * len(values) if x in ("relative_humidity_2m", "cloud_cover") else [0.0] * len(values) for x in WEATHER.measure_names)]
        lists[1 + WEATHER.measure_names.index("apparent_temperature")] = values
        lists[1 + WEATHER.measure_names.index("surface_pressure")] = [1000.0] * 24 + [1003.0] * (len(values) - 24)
        return (f"s{site}/weather_2026-01-01_00-00-00.json", site, tuple(lists), landed, (unit,))

    weather = spark.createDataFrame([row(1, [15.0, 22.0, 22.1, None, 16.0, *[0.0] * 21], "°C"), row(2, [59.0, 71.6, 22.0], "°F")], feed_schema(WEATHER) + ", hourly_units struct<apparent_temperature:string>")
    aq = spark.createDataFrame([document(AIR_QUALITY, f"s{i}/aq_2026-01-01_00-00-00.json", i, start, 26, landed, 99) for i in (1, 2)], feed_schema(AIR_QUALITY))
    found = {tuple(r) for r in series.optimum_spells(weather, aq).where("kpi IN ('apparent_temperature', 'surface_pressure_slope')").collect()}
    hour = lambda h: start + dt.timedelta(hours=h)
    assert found == {(1, "apparent_temperature", hour(0), hour(1), 2), (1, "apparent_temperature", hour(4), hour(4), 1), (2, "apparent_temperature", hour(0), hour(1), 2), (1, "surface_pressure_slope", hour(24), hour(25), 2)}


def test_overwritten_files_correct_the_facts(spark, tmp_path):
    first, again, day = T(2026, 1, 1), T(2026, 2, 3), T(2026, 1, 1)
    path = "s/weather_2026-01-01_00-00-00.json"
    rows = [document(WEATHER, path, 1, day, 3, first, 1), document(WEATHER, path, 1, day, 2, again, 1), document(WEATHER, "s/weather_2026-01-02_00-00-00.json", 1, T(2026, 1, 2), 2, first, 50)]
    aq = [document(AIR_QUALITY, f"s/aq_2026-01-0{i}_00-00-00.json", 1, T(2026, 1, i), 3, first) for i in (1, 2)]
    for spec, found in ((WEATHER, rows), (AIR_QUALITY, aq)):
        spark.createDataFrame(found + found[:1], feed_schema(spec)).write.parquet(str(tmp_path / f"{spec.name}_docs.parquet"))
    changed = jobs.reload_overwritten_files(spark, str(tmp_path)).collect()
    # 1 January loses an hour, so the first pressure delta of 2 January changes
    assert {(r.site_id, r.day.day, r.removed, r.added) for r in changed} == {(1, 1, 1, 0), (1, 2, 1, 1)}
