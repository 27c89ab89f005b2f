import datetime as dt

from hourwise.functions import file_name, file_version, parse_hour, site_from_path
from hourwise.functions.paths import feed_of_name


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_file_version_parses_both_prefixes(spark):
    assert _one(spark, file_version("v", ["weather_"]), "x/weather_2026-08-28_13-05-00.json") == dt.datetime(2026, 8, 28, 13, 5, 0)
    assert _one(spark, file_version("v", ["aq_"]), "x/aq_2026-08-28_13-05-00.json") == dt.datetime(2026, 8, 28, 13, 5, 0)
    assert _one(spark, file_version("v", ["weather_"]), "x/retry_weather_2026-08-28_13-05-00.json") == dt.datetime(2026, 8, 28, 13, 5, 0)


def test_file_version_null_for_other_names(spark):
    for name in ["x/aq_2026-08-28_13-05-00.json", "x/other.json", "x/weather_old.json", "x/weather_2026-02-30_00-00-00.json",
                 "x/weather_2026-02-01_24-00-00.json", "x/weather_2026-08-28_13-05-00.json.tmp", None]:
        assert _one(spark, file_version("v", ["weather_"]), name) is None, name


def test_file_version_no_error_with_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    assert _one(spark, file_version("v", ["weather_"]), "weather_2026-02-30_00-00-00.json") is None


def test_parse_hour_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert _one(spark, parse_hour("v"), "2026-03-29T02:00") == dt.datetime(2026, 3, 29, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for bad in ["2026-03-29", "2026-03-29T02:00:00", "2026-02-30T01:00", "junk", None]:
        assert _one(spark, parse_hour("v"), bad) is None


def test_paths(spark):
    path = "file:/data/landing/feeds/site_id=42/weather_2026-01-01_00-00-00.json"
    assert _one(spark, file_name("v"), path) == "weather_2026-01-01_00-00-00.json"
    assert _one(spark, site_from_path("v"), path) == 42
    assert _one(spark, site_from_path("v"), "file:/a/site_id=x1/weather_old.json") is None
    assert _one(spark, site_from_path("v"), "file:/a/weather_old.json") is None
    assert _one(spark, feed_of_name("v"), "aq_old.json") == "aq"
    assert _one(spark, feed_of_name("v"), "retry_weather_2026-01-01_00-00-00.json") is None
