import datetime as dt
import os
import random
import re

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.jobs import audits as audit_jobs
from hourwise.operators import audits, normalize, series, versions
from hourwise.specs import AIR_QUALITY, WEATHER

T = dt.datetime
HOURLY = "struct<time:array<string>,pm2_5:array<double>,ozone:array<double>,european_aqi:array<bigint>>"


def _aq_docs(spark, rows):
    return spark.createDataFrame(rows, f"_source_file string, site_id bigint, hourly {HOURLY}, file_modified_at timestamp_ntz")


def test_hourly_rows_pad_short_lists_and_drop_null_lists(spark):
    docs = _aq_docs(spark, [
        ("a/aq_2026-01-01_00-00-00.json", 1, (["2026-01-01T00:00", "2026-01-01T01:00", "bad"], [1.0], [2.0, 3.0, 4.0], [5, 6, 7]), T(2026, 1, 1)),
        ("a/aq_2026-01-02_00-00-00.json", 1, (["2026-01-02T00:00"], None, [1.0], [1]), T(2026, 1, 2)),
        ("a/aq_2026-01-03_00-00-00.json", 1, None, T(2026, 1, 3)),
    ])
    rows = normalize.hourly_rows(docs, AIR_QUALITY).collect()
    assert len(rows) == 3
    assert [r["pm2_5"] for r in rows] == [1.0, None, None]
    assert rows[2]["time"] is None and rows[2]["european_aqi"] == 7
    zipped = normalize.zip_positions(docs, AIR_QUALITY).collect()
    assert [(r["pos"], r["time_text"]) for r in zipped] == [(0, "2026-01-01T00:00"), (1, "2026-01-01T01:00"), (2, "bad")]


def test_first_landing_keeps_earliest_and_collapses_copies(spark):
    h = (["2026-01-01T00:00"], [1.0], [1.0], [1])
    h2 = (["2026-01-01T00:00"], [9.0], [9.0], [9])
    docs = _aq_docs(spark, [("p", 1, h, T(2026, 1, 1)), ("p", 1, h, T(2026, 1, 1)), ("p", 1, h2, T(2026, 1, 5))])
    out = normalize.first_landing(docs).collect()
    assert len(out) == 1 and out[0]["hourly"]["pm2_5"] == [1.0]


def test_first_landing_tells_rows_apart_by_all_their_values(spark):
    def one(values):
        return (["2026-01-01T00:00", "2026-01-01T01:00"], values, [1.0], [1])

    contents = [one([0.0, None]), one([-0.0, None]), one([None, 0.0]), one(None), None]
    docs = _aq_docs(spark, [("p", 1, h, T(2026, 1, 1)) for h in contents])
    assert normalize.first_landing(docs).count() == docs.distinct().count() == 4


def test_first_hours_equal_those_of_whole_documents(spark):
    docs = _aq_docs(spark, [
        ("a/aq_2026-01-01_00-00-00.json", 1, (["2026-01-01T00:00", "bad"], [1.0], [2.0, 3.0, 4.0], [5]), T(2026, 1, 1)),
        ("a/aq_2026-01-01_00-00-00.json", 1, (["2026-01-01T00:00"], [7.0], [7.0], [7]), T(2026, 1, 2)),
        ("a/aq_2026-01-02_00-00-00.json", 1, (["2026-01-02T00:00"], None, [1.0], [1]), T(2026, 1, 2)),
        ("a/no version", 1, (["2026-01-03T00:00"], [1.0], [1.0], [1]), T(2026, 1, 3)),
    ])
    got = normalize.first_hours(docs, AIR_QUALITY, ["ozone"])
    want = normalize.versioned_hours(normalize.first_landing(docs), AIR_QUALITY).select(*got.columns)
    assert got.count() == 4 and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def _moved(spark, job, folder, capsys):
    """The columns of each shuffle of a job over tables without rows."""
    for spec in (WEATHER, AIR_QUALITY):
        docs = spark.createDataFrame([], spec.document_schema()).selectExpr("'' _source_file", "0L site_id", "*", "timestamp_ntz'2026-01-01' file_modified_at")
        docs.write.parquet(f"{folder}/{spec.name}_docs.parquet")
    job(spark, str(folder)).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved
    return " ".join(moved)


def test_superseded_hours_move_only_times(spark, tmp_path, capsys):
    moved = _moved(spark, audit_jobs.superseded_hours, tmp_path, capsys)
    assert "hourly" not in moved and "temperature_2m" not in moved


def test_forecast_revisions_move_only_times_and_temperatures(spark, tmp_path, capsys):
    moved = _moved(spark, audit_jobs.forecast_revisions, tmp_path, capsys)
    assert "hourly" not in moved and "wind_speed_10m" not in moved


def test_hour_accounting_moves_only_times(spark, tmp_path, capsys):
    moved = _moved(spark, audit_jobs.hour_accounting, tmp_path, capsys)
    assert "hourly" not in moved and "ozone" not in moved


def test_superseded_files_are_found_without_moving_whole_documents(spark, tmp_path, capsys):
    def job(spark, folder):
        return audits.superseded_files(spark.read.parquet(f"{folder}/weather_docs.parquet"), WEATHER)

    moved = _moved(spark, job, tmp_path, capsys)
    assert "hourly" not in moved and "temperature_2m" not in moved


def _versioned(spark, rows):
    return spark.createDataFrame(rows, "_source_file string, site_id bigint, time timestamp_ntz, source_file_timestamp timestamp_ntz")


def test_newest_per_day_judges_each_day_of_a_file_alone(spark):
    # Made-up files: a two-day forecast, then a re-issue of its second day, and a file without a version.
    rows = [("forecast", 7, T(2026, 3, 9, 22), T(2026, 3, 9, 1)), ("forecast", 7, T(2026, 3, 10, 2), T(2026, 3, 9, 1)),
            ("forecast", 7, T(2026, 3, 10, 3), T(2026, 3, 9, 1)), ("second day", 7, T(2026, 3, 10, 3), T(2026, 3, 10, 1)),
            ("no version", 7, T(2026, 3, 11, 5), None)]
    kept = {(r["_source_file"], r["time"]) for r in versions.newest_per_day(_versioned(spark, rows)).collect()}
    assert kept == {("forecast", T(2026, 3, 9, 22)), ("second day", T(2026, 3, 10, 3))}


def test_newest_per_day_ties_partial_reissue_and_sites(spark):
    rows = [("old", 1, T(2026, 1, 1, h), T(2026, 1, 1, 0)) for h in range(24)]
    rows += [("new", 1, T(2026, 1, 1, h), T(2026, 1, 1, 12)) for h in range(6)]
    rows += [("tie", 1, T(2026, 1, 1, 3), T(2026, 1, 1, 12))]
    rows += [("other-site", 2, T(2026, 1, 1, 7), T(2026, 1, 1, 0))]
    kept = versions.newest_per_day(_versioned(spark, rows)).collect()
    assert len([r for r in kept if r["site_id"] == 1]) == 7
    assert [r["_source_file"] for r in kept if r["site_id"] == 2] == ["other-site"]


def test_resolve_version_prefers_metadata_and_drops_orphans(spark):
    layout = "_source_file string, source_file_timestamp timestamp_ntz"
    stored = [("named", T(2025, 10, 3, 18)), ("named", None), ("unnamed", T(2025, 10, 4, 18)), ("unnamed", None), ("gone", T(2025, 10, 5, 18))]
    known = [("named", T(2025, 10, 3, 6, 5)), ("unnamed", None), ("never stored", T(2025, 10, 6))]
    out = versions.resolve_version(spark.createDataFrame(stored, layout), spark.createDataFrame(known, layout)).collect()
    assert sorted(map(str, ((r["_source_file"], r["source_file_timestamp"]) for r in out))) == sorted(map(str, [
        ("named", T(2025, 10, 3, 6, 5)), ("named", T(2025, 10, 3, 6, 5)), ("unnamed", T(2025, 10, 4, 18)), ("unnamed", None)]))


def test_previous_delta_matches_one_window_over_the_whole_series(spark):
    rng = random.Random(7)
    rows = []
    for site in (1, 2, 3):
        for _ in range(300):
            t = T(2026, 1, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 20))
            p = None if rng.random() < 0.05 else float(rng.randrange(990, 1030))
            rows.append((site, t, p, float(rng.randrange(0, 3))))
    df = spark.createDataFrame(rows, "site_id bigint, time timestamp_ntz, surface_pressure double, other double")
    got = series.previous_delta(df, "surface_pressure", ["other", "surface_pressure"], "d")
    w = Window.partitionBy("site_id").orderBy("time", F.col("other").asc_nulls_first(), F.col("surface_pressure").asc_nulls_first())
    want = df.withColumn("d", F.col("surface_pressure") - F.lag("surface_pressure").over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_previous_delta_and_24h_change_across_gap(spark):
    df = spark.createDataFrame([(1, T(2026, 1, 1, 1), 1010.0), (1, T(2026, 1, 1, 5), 1014.0), (1, T(2026, 1, 2, 5), 1011.0)],
                               "site_id bigint, time timestamp_ntz, surface_pressure double")
    delta = {r["time"]: r["d"] for r in series.previous_delta(df, "surface_pressure", ["surface_pressure"], "d").collect()}
    assert delta == {T(2026, 1, 1, 1): None, T(2026, 1, 1, 5): 4.0, T(2026, 1, 2, 5): -3.0}
    change = {r["time"]: r["c"] for r in series.change_over(df, "surface_pressure", "c", 24).collect()}
    assert change == {T(2026, 1, 1, 1): None, T(2026, 1, 1, 5): None, T(2026, 1, 2, 5): -3.0}


def test_align_feeds_multiplies_repeated_hours(spark):
    w = spark.createDataFrame([(1, T(2026, 1, 1), *([1.0] * 7)), (1, T(2026, 1, 1), *([2.0] * 7)), (1, None, *([3.0] * 7))],
                              "site_id bigint, time timestamp_ntz, " + ", ".join(f"{m} double" for m in WEATHER.measure_names))
    a = spark.createDataFrame([(1, T(2026, 1, 1), 1.0, 1.0, 1), (1, T(2026, 1, 1), 2.0, 2.0, 2), (1, None, 1.0, 1.0, 1)],
                              "site_id bigint, time timestamp_ntz, pm2_5 double, ozone double, european_aqi bigint")
    assert series.align_feeds(w, a).count() == 4


def test_newest_hours_by_file_day_equals_rank_over_hours(spark, data_root):
    import os

    for sub in ("odd", "sf0.001"):
        for name, spec in (("weather_docs", WEATHER), ("aq_docs", AIR_QUALITY)):
            docs = spark.read.parquet(os.path.join(data_root, sub, f"{name}.parquet"))
            got = series.newest_hours(docs, spec)
            want = versions.newest_per_day(normalize.versioned_hours(normalize.first_landing(docs), spec))
            assert got.columns == want.columns
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, (sub, name)


def test_newest_hours_keeps_undated_hours_of_the_newest_file(spark):
    # Made-up documents: an unreadable time, a tie between two files and a partial re-issue.
    day = ["2026-01-01T00:00", "2026-01-01T01:00"]
    docs = _aq_docs(spark, [
        ("s/aq_2026-01-01_00-00-00.json", 1, (day + ["bad"], [1.0, 1.0, 1.0], [1.0] * 3, [1] * 3), T(2026, 1, 1)),
        ("s/aq_2026-01-01_12-00-00.json", 1, (day[:1], [2.0], [2.0], [2]), T(2026, 1, 1, 12)),
        ("t/aq_2026-01-01_12-00-00.json", 1, (day[1:], [3.0], [3.0], [3]), T(2026, 1, 1, 12)),
        ("s/aq_2025-12-31_00-00-00.json", 1, (["x"], [4.0], [4.0], [4]), T(2026, 1, 1)),
    ])
    kept = sorted(((r["time"], r["pm2_5"]) for r in series.newest_hours(docs, AIR_QUALITY).collect()), key=lambda r: (r[0] is not None, r[0] or T.min))
    assert kept == [(None, 1.0), (T(2026, 1, 1, 0), 2.0), (T(2026, 1, 1, 1), 3.0)]


def test_document_days_equal_dates_of_exploded_hours(spark, data_root):
    import os

    for sub in ("odd", "sf0.001"):
        for name, spec in (("weather_docs", WEATHER), ("aq_docs", AIR_QUALITY)):
            docs = spark.read.parquet(os.path.join(data_root, sub, f"{name}.parquet")).withColumn("_id", F.monotonically_increasing_id())
            got = docs.select("_id", F.explode(normalize.dated_days(spec)).alias("day"))
            hours = normalize.hourly_rows(docs, spec, keep=["_id"])
            want = hours.where(F.col("time").isNotNull()).select("_id", F.to_date("time").alias("day")).distinct()
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, (sub, name)
            got_all = docs.select("_id", F.explode(normalize.covered_days(spec)).alias("day"))
            want_all = hours.select("_id", F.to_date("time").alias("day")).distinct()
            assert got_all.exceptAll(want_all).count() == 0 and want_all.exceptAll(got_all).count() == 0, (sub, name)


def test_stale_sites_flags_lagging_and_missing_feeds(spark):
    from hourwise.operators import audits
    from hourwise.specs import AIR_QUALITY, WEATHER

    sites = spark.createDataFrame([(1,), (2,), (3,)], "site_id bigint")
    docs = "_source_file string, site_id bigint"
    # Made-up landed paths: site 1 lags three days, site 2 is current, site 3 never delivered.
    weather = spark.createDataFrame(
        [("f/site_id=1/weather_2026-01-07_00-05-00.json", 1), ("f/site_id=2/weather_2026-01-10_00-05-00.json", 2),
         ("f/site_id=2/weather_old.json", 2)], docs)
    aq = spark.createDataFrame([("f/site_id=1/aq_2026-01-10_00-05-09.json", 1), ("f/site_id=2/aq_2026-01-09_12-05-09.json", 2)], docs)
    rows = {r["site_id"]: r for r in audits.stale_sites(sites, weather, aq, WEATHER, AIR_QUALITY, max_age_days=2).collect()}
    assert (rows[1]["weather_days_behind"], rows[1]["aq_days_behind"], rows[1]["stale"]) == (3, 0, True)
    assert (rows[2]["weather_days_behind"], rows[2]["aq_days_behind"], rows[2]["stale"]) == (0, 1, False)
    assert (rows[3]["newest_weather_version"], rows[3]["weather_days_behind"], rows[3]["stale"]) == (None, None, True)


def test_landing_delays_use_wall_clock_differences(spark):
    from hourwise.operators import audits

    # Made-up landings: one 30 minutes after its version, one a day and a half late
    # (landed again later, which does not count), one without a version.
    docs = spark.createDataFrame(
        [("f/site_id=1/weather_2026-03-29_00-30-00.json", 1, T(2026, 3, 29, 1, 0)),
         ("f/site_id=1/weather_2026-03-28_12-00-00.json", 1, T(2026, 3, 30, 0, 0)),
         ("f/site_id=1/weather_2026-03-28_12-00-00.json", 1, T(2026, 4, 2, 0, 0)),
         ("f/site_id=1/weather_old.json", 1, T(2026, 3, 29, 3, 0))],
        "_source_file string, site_id bigint, file_modified_at timestamp_ntz",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = audits.landing_delays(docs, WEATHER).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["feed"], row["files"], row["late_files"]) == ("weather", 2, 1)
    assert row["max_delay_hours"] == 36.0 and row["mean_delay_hours"] == (0.5 + 36.0) / 2


def _weather_docs(spark, rows):
    """Made-up documents of one hour list each: (path, °F for temperature_2m, hours, temperatures, pressures)."""
    texts = ", ".join(f"{m}: string" for m in ["time", *WEATHER.measure_names])
    lists = ", ".join(f"{m}: array<{t.simpleString()}>" for m, t in WEATHER.measures)
    docs = []
    for path, fahrenheit, hours, temperature, pressure in rows:
        values = {m: [1] * len(hours) if t.simpleString() == "bigint" else [1.0] * len(hours) for m, t in WEATHER.measures}
        values |= {"temperature_2m": temperature, "surface_pressure": pressure}
        units = {m: "" for m in ["time", *WEATHER.measure_names]} | {"temperature_2m": "°F" if fahrenheit else "°C"}
        docs.append((path, 1, {"time": hours} | values, units, T(2026, 1, 1)))
    return spark.createDataFrame(docs, f"_source_file string, site_id bigint, hourly struct<time: array<string>, {lists}>, hourly_units struct<{texts}>, file_modified_at timestamp_ntz")


HOURS = ["2026-01-01T00:00", "2026-01-01T01:00"]
AQ_ROW = ("site_id=1/aq_2026-01-01_00-00-05.json", 1, (HOURS, [5.0, 6.0], [7.0, 8.0], [9, 10]), T(2026, 1, 1))


def test_facts_in_celsius_convert_by_each_document_and_measure(spark):
    for fahrenheit, want in ((True, [(0.0, 1.0, None), (100.0, 1.0, 2.0)]), (False, [(32.0, 1.0, None), (212.0, 1.0, 2.0)])):
        docs = _weather_docs(spark, [("site_id=1/weather_2026-01-01_00-00-00.json", fahrenheit, HOURS, [32.0, 212.0], [1000.0, 1002.0])])
        facts = series.facts_in_celsius(docs, _aq_docs(spark, [AQ_ROW])).orderBy("time").collect()
        assert [(r["temperature_2m"], r["apparent_temperature"], r["surface_pressure_delta"]) for r in facts] == want


def test_partial_documents_keep_their_hours_only_if_asked(spark):
    # The newer document lacks its temperatures and one of its pressures.
    docs = _weather_docs(spark, [
        ("site_id=1/weather_2026-01-01_00-00-00.json", False, HOURS, [3.0, 4.0], [1000.0, 1001.0]),
        ("site_id=1/weather_2026-01-01_06-00-00.json", False, HOURS, None, [990.0]),
    ])
    aq = _aq_docs(spark, [AQ_ROW])
    found = {partial: [(r["temperature_2m"], r["surface_pressure"]) for r in series.hourly_facts(docs, aq, partial=partial).orderBy("time").collect()] for partial in (False, True)}
    assert found == {False: [(3.0, 1000.0), (4.0, 1001.0)], True: [(None, 990.0), (None, None)]}


def test_facts_across_layouts_take_old_rows_of_known_files_and_new_documents(spark):
    # Old rows: of a file without a stamp, whose stored version is newest, and of a file that is gone.
    docs = _weather_docs(spark, [
        ("site_id=1/weather_old.json", False, HOURS, [1.0, 1.0], [1000.0, 1000.0]),
        ("site_id=1/weather_2026-01-01_00-00-00.json", False, HOURS, [2.0, 2.0], [1001.0, 1001.0]),
    ])
    names = ", ".join(f"{m} {t.simpleString()}" for m, t in WEATHER.measures)
    values = {"temperature_2m": 30.0, "relative_humidity_2m": 1, "cloud_cover": 1}
    row = [values.get(m, 5.0) for m in WEATHER.measure_names]
    old = spark.createDataFrame(
        [("site_id=1/weather_old.json", T(2026, 1, 1, 1), *row, T(2026, 1, 1, 18)), ("site_id=1/weather_gone.json", T(2026, 1, 1), *row, T(2026, 1, 2))],
        f"_source_file string, time timestamp_ntz, {names}, source_file_timestamp timestamp_ntz")
    facts = series.facts_across_layouts(old, docs, _aq_docs(spark, [AQ_ROW])).collect()
    assert [(r["time"], r["temperature_2m"]) for r in facts] == [(T(2026, 1, 1, 1), 30.0)]


def test_hours_meet_their_file_without_sorts_or_copies_on_the_driver(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "weather_docs.parquet"))
    hours = normalize.hourly_rows(docs, WEATHER)
    for found in (normalize.attach_version(hours, normalize.metadata(docs, WEATHER)), normalize.attach_units(hours, normalize.units(docs, WEATHER), ["temperature_2m"])):
        plan = found._jdf.queryExecution().executedPlan()
        assert plan.execute().count() > 0  # adaptive execution has chosen its joins now
        text = plan.toString().split("== Initial Plan ==")[0]
        assert "ShuffledHashJoin" in text and "Broadcast" not in text and "Sort " not in text
