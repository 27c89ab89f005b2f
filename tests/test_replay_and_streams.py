import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from hourwise.operators import series
from hourwise.plans.replay import replay_newest_hours
from hourwise.plans.warehouse import Warehouse
from hourwise.specs import WEATHER

T = dt.datetime
W_HOURLY = "struct<time:array<string>," + ",".join(
    f"{m}:array<{'bigint' if t.simpleString() == 'bigint' else 'double'}>" for m, t in WEATHER.measures
) + ">"


def _doc(path, site, start, hours, landed, value=1.0):
    times = [(start + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M") for i in range(hours)]
    lists = [[value] * hours if t.simpleString() == "double" else [int(value)] * hours for _, t in WEATHER.measures]
    return (path, site, (times, *lists), landed)


def _docs(spark, rows):
    return spark.createDataFrame(rows, f"_source_file string, site_id bigint, hourly {W_HOURLY}, file_modified_at timestamp_ntz")


def test_replay_matches_round_by_round_recompute(spark):
    day = T(2026, 1, 10)
    rows = [
        _doc("s/weather_2026-01-10_00-05-00.json", 1, day, 24, T(2026, 1, 10, 0, 6)),
        _doc("s/weather_2026-01-10_12-05-00.json", 1, day, 6, T(2026, 1, 10, 12, 6), 2.0),
        _doc("s/weather_2026-01-11_00-05-00.json", 1, day + dt.timedelta(days=1), 48, T(2026, 1, 11, 0, 6)),
        _doc("s/weather_2026-01-20_00-00-00.json", 1, day - dt.timedelta(days=2), 72, T(2026, 1, 20, 3)),
        _doc("s/retry_weather_2026-01-11_00-05-00.json", 1, day + dt.timedelta(days=1), 24, T(2026, 1, 13)),
        _doc("s/weather_old.json", 1, day, 24, T(2026, 1, 12)),
        _doc("t/weather_2026-01-12_00-05-00.json", 2, day + dt.timedelta(days=2), 24, T(2026, 1, 12)),
        _doc("t/weather_2026-01-12_00-05-00.json", 2, day + dt.timedelta(days=2), 24, T(2026, 1, 14), 9.0),
    ]
    docs = _docs(spark, rows)
    got = {(r["run_day"], r["site_id"]): (r["kept_hours"], r["days"], r["replaced_days"]) for r in replay_newest_hours(docs, WEATHER).collect()}

    want = {}
    previous = {}
    rounds = sorted({r[3].date() for r in rows})
    for rd in rounds:
        seen = docs.where(F.to_date("file_modified_at") <= F.lit(rd))
        kept = series.newest_hours(seen, WEATHER).withColumn("day", F.to_date("time")).collect()
        winners = {}
        for r in kept:
            winners[(r["site_id"], r["day"])] = r["source_file_timestamp"]
        for site in {r["site_id"] for r in kept}:
            mine = [r for r in kept if r["site_id"] == site]
            days = {r["day"] for r in mine if r["day"] is not None}
            replaced = sum(1 for d in days if (site, d) in previous and previous[(site, d)] != winners[(site, d)])
            want[(rd, site)] = (len(mine), len(days), replaced)
        previous = winners
    assert got == want


def _write(root, rel, body, when):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(body)
    t = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (t, t))


DOC = '{"latitude": 1.5, "utc_offset_seconds": 3600, "hourly_units": {"time": "iso8601", "pm2_5": "µg/m³"}, "hourly": {"time": ["2026-01-01T00:00", "2026-01-01T01:00"], "pm2_5": [1, 2.5], "ozone": [3.0, 4.0], "european_aqi": [5, 6], "precipitation": [0, 0]}}'


def test_snapshot_replaces_whole_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    wh.snapshot(spark.range(5), "t")
    wh.snapshot(spark.range(3), "t")
    assert sorted(r["id"] for r in wh.read("t").collect()) == [0, 1, 2]
