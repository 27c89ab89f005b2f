"""Reference SQL (DuckDB dialect) for the silver and old-layout version jobs."""

from hourwise.jobs.facts_sql import NEWEST_AIR_QUALITY_CTE, NEWEST_WEATHER_CTE

# Every bronze weather row's hours (no de-duplication): lists zipped by position.
ALL_WEATHER_HOURS_CTE = r"""
wa_pos AS (
  SELECT *, unnest(range(greatest(len(hourly.time), len(hourly.temperature_2m), len(hourly.relative_humidity_2m),
      len(hourly.apparent_temperature), len(hourly.wind_speed_10m), len(hourly.surface_pressure),
      len(hourly.cloud_cover), len(hourly.uv_index)))) AS i
  FROM weather_docs
  WHERE hourly.time IS NOT NULL AND hourly.temperature_2m IS NOT NULL AND hourly.relative_humidity_2m IS NOT NULL
    AND hourly.apparent_temperature IS NOT NULL AND hourly.wind_speed_10m IS NOT NULL
    AND hourly.surface_pressure IS NOT NULL AND hourly.cloud_cover IS NOT NULL AND hourly.uv_index IS NOT NULL
),
wa_hours AS (
  SELECT _source_file, site_id,
    CASE WHEN regexp_full_match(hourly.time[i + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
         THEN try_strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') END AS time,
    hourly.temperature_2m[i + 1] AS temperature_2m,
    hourly.relative_humidity_2m[i + 1] AS relative_humidity_2m,
    hourly.apparent_temperature[i + 1] AS apparent_temperature,
    hourly.wind_speed_10m[i + 1] AS wind_speed_10m,
    hourly.surface_pressure[i + 1] AS surface_pressure,
    hourly.cloud_cover[i + 1] AS cloud_cover,
    hourly.uv_index[i + 1] AS uv_index,
    utc_offset_seconds
  FROM wa_pos
)
"""

WEATHER_HOURLY_SQL = "WITH " + ALL_WEATHER_HOURS_CTE + "SELECT * EXCLUDE (utc_offset_seconds) FROM wa_hours"

AIR_QUALITY_HOURLY_SQL = r"""
WITH p AS (
  SELECT *, unnest(range(greatest(len(hourly.time), len(hourly.pm2_5), len(hourly.ozone), len(hourly.european_aqi)))) AS i
  FROM aq_docs
  WHERE hourly.time IS NOT NULL AND hourly.pm2_5 IS NOT NULL AND hourly.ozone IS NOT NULL AND hourly.european_aqi IS NOT NULL
)
SELECT _source_file, site_id,
  CASE WHEN regexp_full_match(hourly.time[i + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
       THEN try_strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') END AS time,
  hourly.pm2_5[i + 1] AS pm2_5, hourly.ozone[i + 1] AS ozone, hourly.european_aqi[i + 1] AS european_aqi
FROM p
"""

ZIP_ARRAYS_SQL = r"""
WITH p AS (
  SELECT *, unnest(range(greatest(len(hourly.time), len(hourly.pm2_5), len(hourly.ozone), len(hourly.european_aqi)))) AS i
  FROM aq_docs
  WHERE hourly.time IS NOT NULL AND hourly.pm2_5 IS NOT NULL AND hourly.ozone IS NOT NULL AND hourly.european_aqi IS NOT NULL
)
SELECT _source_file, CAST(i AS INTEGER) AS pos, hourly.time[i + 1] AS time_text,
  hourly.pm2_5[i + 1] AS pm2_5, hourly.ozone[i + 1] AS ozone, hourly.european_aqi[i + 1] AS european_aqi
FROM p
"""

WEATHER_UNITS_SQL = r"""
SELECT _source_file, site_id, hourly_units.time AS time_unit, hourly_units.temperature_2m AS temperature_2m_unit,
  hourly_units.relative_humidity_2m AS relative_humidity_2m_unit, hourly_units.apparent_temperature AS apparent_temperature_unit,
  hourly_units.wind_speed_10m AS wind_speed_10m_unit, hourly_units.surface_pressure AS surface_pressure_unit,
  hourly_units.cloud_cover AS cloud_cover_unit, hourly_units.uv_index AS uv_index_unit
FROM weather_docs
"""

AIR_QUALITY_UNITS_SQL = r"""
SELECT _source_file, site_id, hourly_units.time AS time_unit, hourly_units.pm2_5 AS pm2_5_unit,
  hourly_units.ozone AS ozone_unit, hourly_units.european_aqi AS european_aqi_unit
FROM aq_docs
"""

# Version of a path: the stamp right before .json, after the feed prefix.
WEATHER_METADATA_SQL = r"""
SELECT _source_file, site_id, latitude, longitude, generationtime_ms, utc_offset_seconds, timezone,
  timezone_abbreviation, elevation,
  CASE WHEN regexp_matches(_source_file, 'weather_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json$')
       THEN try_strptime(regexp_extract(_source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.json$', 1),
                         '%Y-%m-%d_%H-%M-%S') END AS source_file_timestamp
FROM weather_docs
"""

AIR_QUALITY_METADATA_SQL = r"""
SELECT _source_file, site_id, latitude, longitude, generationtime_ms, utc_offset_seconds, timezone,
  timezone_abbreviation, elevation,
  CASE WHEN regexp_matches(_source_file, 'aq_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json$')
       THEN try_strptime(regexp_extract(_source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.json$', 1),
                         '%Y-%m-%d_%H-%M-%S') END AS source_file_timestamp
FROM aq_docs
"""

FILE_TIMESTAMP_SQL = "SELECT DISTINCT _source_file, source_file_timestamp FROM (" + WEATHER_METADATA_SQL + ")"

PARSE_HOUR_SQL = r"""
SELECT time_text,
  CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
       THEN try_strptime(time_text, '%Y-%m-%dT%H:%M') END AS time
FROM (SELECT DISTINCT unnest(hourly.time) AS time_text FROM weather_docs) WHERE time_text IS NOT NULL
"""

LOCAL_TO_UTC_SQL = "WITH " + ALL_WEATHER_HOURS_CTE + r"""
SELECT _source_file, site_id, time, time - to_seconds(utc_offset_seconds) AS time_utc FROM wa_hours
"""

ATTACH_UNITS_SQL = "WITH " + ALL_WEATHER_HOURS_CTE + r"""
SELECT h._source_file, h.site_id, h.time, h.temperature_2m, u.hourly_units.temperature_2m AS temperature_2m_unit,
  h.wind_speed_10m, u.hourly_units.wind_speed_10m AS wind_speed_10m_unit
FROM wa_hours h LEFT JOIN weather_docs u ON h._source_file = u._source_file
"""

ATTACH_VERSION_SQL = "WITH " + ALL_WEATHER_HOURS_CTE + r"""
SELECT h.* EXCLUDE (utc_offset_seconds), m.source_file_timestamp
FROM wa_hours h JOIN (""" + FILE_TIMESTAMP_SQL + r""") m ON h._source_file = m._source_file
"""

LATEST_HOURLY_SQL = "WITH " + NEWEST_WEATHER_CTE + "SELECT * FROM w_new"

LATEST_HOURLY_AIR_QUALITY_SQL = "WITH " + NEWEST_AIR_QUALITY_CTE + "SELECT * FROM a_new"

# Old-layout rows with the site parsed from the landing folder.
LEGACY_CTE = r"""
legacy AS (
  SELECT _source_file,
    CASE WHEN regexp_matches(regexp_extract(_source_file, '^(.*)/[^/]*$', 1), '(^|/)site_id=-?[0-9]+(/|$)')
         THEN TRY_CAST(regexp_extract(regexp_extract(_source_file, '^(.*)/[^/]*$', 1), '(^|/)site_id=(-?[0-9]+)(/|$)', 2) AS BIGINT) END AS site_id,
    time, temperature_2m, relative_humidity_2m, apparent_temperature, wind_speed_10m, surface_pressure, cloud_cover,
    uv_index, source_file_timestamp
  FROM weather_hourly_legacy
)
"""

DROP_UNVERSIONED_SQL = "WITH " + LEGACY_CTE + "SELECT * FROM legacy WHERE source_file_timestamp IS NOT NULL"

LATEST_FILE_PER_DAY_SQL = "WITH " + LEGACY_CTE + r"""
SELECT * EXCLUDE (best) FROM (
  SELECT *, max(source_file_timestamp) OVER (PARTITION BY site_id, CAST(time AS DATE)) AS best
  FROM legacy WHERE source_file_timestamp IS NOT NULL)
WHERE source_file_timestamp = best
"""

RESOLVE_VERSION_SQL = "WITH " + LEGACY_CTE + r""",
meta AS (""" + FILE_TIMESTAMP_SQL + r""")
SELECT l._source_file, l.site_id, l.time, l.temperature_2m, l.relative_humidity_2m, l.apparent_temperature,
  l.wind_speed_10m, l.surface_pressure, l.cloud_cover, l.uv_index,
  coalesce(m.source_file_timestamp, l.source_file_timestamp) AS source_file_timestamp
FROM legacy l JOIN meta m ON l._source_file = m._source_file
"""

LATEST_HOURLY_LEGACY_SQL = "WITH resolved AS (" + RESOLVE_VERSION_SQL + r""")
SELECT * EXCLUDE (best) FROM (
  SELECT *, max(source_file_timestamp) OVER (PARTITION BY site_id, CAST(time AS DATE)) AS best
  FROM resolved WHERE source_file_timestamp IS NOT NULL)
WHERE source_file_timestamp = best
"""

TABLE_BATCH_SCAN_SQL = "SELECT * FROM aq_docs"

# Day-by-day replay, stated by brute force: every round joined to all hours
# landed by then, newest files per site and day within each round, and
# winners compared with the previous round's.
REPLAY_DAILY_REFRESH_SQL = r"""
WITH rounds AS (SELECT DISTINCT CAST(file_modified_at AS DATE) AS run_day FROM weather_docs),
prev AS (SELECT run_day, lag(run_day) OVER (ORDER BY run_day) AS prev_day FROM rounds),
first AS (
  SELECT DISTINCT * EXCLUDE (first_landed) FROM (
    SELECT *, min(file_modified_at) OVER (PARTITION BY _source_file) AS first_landed FROM weather_docs)
  WHERE file_modified_at = first_landed),
pos AS (
  SELECT *, unnest(range(greatest(len(hourly.time), len(hourly.temperature_2m), len(hourly.relative_humidity_2m),
      len(hourly.apparent_temperature), len(hourly.wind_speed_10m), len(hourly.surface_pressure),
      len(hourly.cloud_cover), len(hourly.uv_index)))) AS i
  FROM first
  WHERE hourly.time IS NOT NULL AND hourly.temperature_2m IS NOT NULL AND hourly.relative_humidity_2m IS NOT NULL
    AND hourly.apparent_temperature IS NOT NULL AND hourly.wind_speed_10m IS NOT NULL
    AND hourly.surface_pressure IS NOT NULL AND hourly.cloud_cover IS NOT NULL AND hourly.uv_index IS NOT NULL),
hours AS (
  SELECT site_id, CAST(file_modified_at AS DATE) AS landed,
    CAST(CASE WHEN regexp_full_match(hourly.time[i + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
         THEN try_strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') END AS DATE) AS day,
    CASE WHEN regexp_matches(_source_file, 'weather_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json$')
         THEN try_strptime(regexp_extract(_source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.json$', 1),
                           '%Y-%m-%d_%H-%M-%S') END AS version
  FROM pos),
per_round AS (SELECT r.run_day, h.site_id, h.day, h.version FROM rounds r JOIN hours h ON h.landed <= r.run_day WHERE h.version IS NOT NULL),
best AS (SELECT run_day, site_id, day, max(version) AS win FROM per_round GROUP BY run_day, site_id, day),
kept AS (
  SELECT p.run_day, p.site_id, p.day FROM per_round p JOIN best b
    ON p.run_day = b.run_day AND p.site_id = b.site_id AND p.day IS NOT DISTINCT FROM b.day AND p.version = b.win),
replaced AS (
  SELECT w.run_day, w.site_id, count(*) AS n
  FROM best w JOIN prev p ON w.run_day = p.run_day
  JOIN best o ON o.run_day = p.prev_day AND o.site_id = w.site_id AND o.day = w.day
  WHERE w.day IS NOT NULL AND o.win <> w.win
  GROUP BY w.run_day, w.site_id),
totals AS (SELECT run_day, site_id, count(*) AS kept_hours, count(DISTINCT day) AS days FROM kept GROUP BY run_day, site_id)
SELECT t.run_day, t.site_id, t.kept_hours, t.days, coalesce(r.n, 0) AS replaced_days
FROM totals t LEFT JOIN replaced r ON t.run_day = r.run_day AND t.site_id = r.site_id
"""
