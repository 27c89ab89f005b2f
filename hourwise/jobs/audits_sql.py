"""Reference SQL (DuckDB dialect) for the audit reports."""

from hourwise.jobs.facts_sql import NEWEST_AIR_QUALITY_CTE, NEWEST_WEATHER_CTE

# Hours of first-landed weather documents; version after either feed prefix.
AUDIT_HOURS_CTE = NEWEST_WEATHER_CTE.replace(
    r"'weather_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json$'",
    r"'(weather_|aq_)[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json$'",
)

RANGE_BACKFILL_SQL = "WITH " + AUDIT_HOURS_CTE + r""",
cover AS (SELECT _source_file, count(DISTINCT CAST(time AS DATE)) AS days_covered FROM w_hours WHERE time IS NOT NULL GROUP BY 1),
win AS (
  SELECT * FROM (
    SELECT *, max(source_file_timestamp) OVER (PARTITION BY site_id, CAST(time AS DATE)) AS best
    FROM w_hours WHERE source_file_timestamp IS NOT NULL AND time IS NOT NULL)
  WHERE source_file_timestamp = best)
SELECT w.site_id, CAST(w.time AS DATE) AS day, w._source_file, w.source_file_timestamp, count(*) AS hours, c.days_covered
FROM win w JOIN cover c ON w._source_file = c._source_file
WHERE c.days_covered > 1
GROUP BY w.site_id, CAST(w.time AS DATE), w._source_file, w.source_file_timestamp, c.days_covered
"""

DAILY_WINNER_AUDIT_SQL = "WITH " + AUDIT_HOURS_CTE + r""",
h AS (SELECT *, CAST(time AS DATE) AS day,
        max(source_file_timestamp) OVER (PARTITION BY site_id, CAST(time AS DATE)) AS wv
      FROM w_hours WHERE time IS NOT NULL),
lost AS (
  SELECT site_id, day, count(*) AS lost_hours FROM (
    SELECT site_id, day, time FROM h WHERE source_file_timestamp IS NOT NULL
    EXCEPT
    SELECT site_id, day, time FROM h WHERE source_file_timestamp = wv)
  GROUP BY ALL)
SELECT h.site_id, h.day,
  count(DISTINCT _source_file) FILTER (WHERE source_file_timestamp IS NOT NULL) AS files,
  count(DISTINCT _source_file) FILTER (WHERE source_file_timestamp IS NULL) AS unversioned_files,
  max(source_file_timestamp) AS winning_version,
  count(DISTINCT _source_file) FILTER (WHERE source_file_timestamp = wv) AS winning_files,
  count(*) FILTER (WHERE source_file_timestamp = wv) AS kept_hours,
  coalesce(max(lost.lost_hours), 0) AS lost_hours
FROM h LEFT JOIN lost ON h.site_id IS NOT DISTINCT FROM lost.site_id AND h.day = lost.day
GROUP BY h.site_id, h.day
"""

SUPERSEDED_HOURS_SQL = "WITH " + AUDIT_HOURS_CTE + r""",
h AS (SELECT * FROM w_hours WHERE time IS NOT NULL AND source_file_timestamp IS NOT NULL),
per_time AS (SELECT site_id, time, max(source_file_timestamp) AS last_version FROM h GROUP BY ALL),
per_day AS (SELECT site_id, CAST(time AS DATE) AS day, max(source_file_timestamp) AS winning_version FROM h GROUP BY ALL)
SELECT t.site_id, t.time, t.last_version, d.winning_version
FROM per_time t JOIN per_day d ON t.site_id IS NOT DISTINCT FROM d.site_id AND CAST(t.time AS DATE) = d.day
WHERE t.last_version < d.winning_version
"""

FORECAST_REVISIONS_SQL = "WITH " + AUDIT_HOURS_CTE + r""",
h AS (SELECT * FROM w_hours WHERE time IS NOT NULL AND source_file_timestamp IS NOT NULL),
b AS (SELECT site_id, time, min(source_file_timestamp) AS f, max(source_file_timestamp) AS l,
        count(DISTINCT source_file_timestamp) AS versions, max(temperature_2m) - min(temperature_2m) AS temperature_range
      FROM h GROUP BY ALL)
SELECT b.site_id, b.time, b.versions, b.f AS first_version, b.l AS last_version,
  (SELECT avg(temperature_2m) FROM h WHERE h.site_id IS NOT DISTINCT FROM b.site_id AND h.time = b.time AND h.source_file_timestamp = b.f) AS temperature_first,
  (SELECT avg(temperature_2m) FROM h WHERE h.site_id IS NOT DISTINCT FROM b.site_id AND h.time = b.time AND h.source_file_timestamp = b.l) AS temperature_last,
  b.temperature_range
FROM b
"""

# Units as (site, feed, field, unit, path) rows; majority by rows, ties to the smallest unit.
UNIT_CONSISTENCY_CHECK_SQL = r"""
WITH u AS (
  SELECT site_id, 'weather' AS feed, _source_file, unnest(['time', 'temperature_2m', 'relative_humidity_2m',
      'apparent_temperature', 'wind_speed_10m', 'surface_pressure', 'cloud_cover', 'uv_index']) AS field,
    unnest([hourly_units.time, hourly_units.temperature_2m, hourly_units.relative_humidity_2m,
      hourly_units.apparent_temperature, hourly_units.wind_speed_10m, hourly_units.surface_pressure,
      hourly_units.cloud_cover, hourly_units.uv_index]) AS unit
  FROM weather_docs WHERE hourly_units IS NOT NULL
  UNION ALL
  SELECT site_id, 'aq', _source_file, unnest(['time', 'pm2_5', 'ozone', 'european_aqi']),
    unnest([hourly_units.time, hourly_units.pm2_5, hourly_units.ozone, hourly_units.european_aqi])
  FROM aq_docs WHERE hourly_units IS NOT NULL
),
v AS (SELECT * FROM u WHERE unit IS NOT NULL),
n AS (SELECT site_id, feed, field, unit, count(*) AS c FROM v GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site_id, feed, field ORDER BY c DESC, unit COLLATE "C") AS r,
             count(*) OVER (PARTITION BY site_id, feed, field) AS units FROM n)
SELECT v.site_id, v.feed, v.field, r.units, count(DISTINCT v._source_file) AS files,
  count(DISTINCT v._source_file) - count(DISTINCT v._source_file) FILTER (WHERE v.unit = r.unit) AS minority_files
FROM v JOIN ranked r ON v.site_id IS NOT DISTINCT FROM r.site_id AND v.feed = r.feed AND v.field = r.field AND r.r = 1
WHERE r.units >= 2
GROUP BY v.site_id, v.feed, v.field, r.units
"""

DOCUMENT_SHAPE_CHECK_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM weather_docs),
l AS (
  SELECT _source_file, site_id, hourly,
    [hourly.time IS NULL, hourly.temperature_2m IS NULL, hourly.relative_humidity_2m IS NULL,
     hourly.apparent_temperature IS NULL, hourly.wind_speed_10m IS NULL, hourly.surface_pressure IS NULL,
     hourly.cloud_cover IS NULL, hourly.uv_index IS NULL] AS nulls,
    [len(hourly.time), len(hourly.temperature_2m), len(hourly.relative_humidity_2m), len(hourly.apparent_temperature),
     len(hourly.wind_speed_10m), len(hourly.surface_pressure), len(hourly.cloud_cover), len(hourly.uv_index)] AS lens
  FROM d
),
s AS (
  SELECT _source_file, site_id,
    CAST(len(hourly.time) AS INTEGER) AS time_count,
    CAST(CASE WHEN hourly IS NULL THEN 8 ELSE len(list_filter(nulls, lambda x: x)) END AS INTEGER) AS null_lists,
    CAST(coalesce(len(list_filter(lens, lambda x: x IS NOT NULL AND x < list_max(lens))), 0) AS INTEGER) AS short_lists,
    CAST(coalesce(len(list_filter(hourly.time, lambda t: t IS NULL OR NOT regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
        OR try_strptime(t, '%Y-%m-%dT%H:%M') IS NULL)), 0) AS INTEGER) AS null_times,
    CAST(coalesce(len(list_filter(hourly.time, lambda t: t IS NOT NULL)) - len(list_distinct(list_filter(hourly.time, lambda t: t IS NOT NULL))), 0) AS INTEGER) AS repeated_times
  FROM l
)
SELECT * FROM s WHERE null_lists > 0 OR short_lists > 0 OR null_times > 0 OR repeated_times > 0
"""

DUPLICATE_DELIVERY_REPORT_SQL = r"""
WITH w AS (SELECT _source_file, count(*) AS n FROM weather_docs GROUP BY ALL),
wv AS (SELECT _source_file, count(*) AS variants FROM (SELECT DISTINCT * FROM weather_docs) GROUP BY 1),
a AS (SELECT _source_file, count(*) AS n FROM aq_docs GROUP BY ALL),
av AS (SELECT _source_file, count(*) AS variants FROM (SELECT DISTINCT * FROM aq_docs) GROUP BY 1)
SELECT d._source_file, 'weather' AS feed, count(*) AS copies, max(wv.variants) AS variants,
  min(file_modified_at) AS first_landed, max(file_modified_at) AS last_landed
FROM weather_docs d JOIN wv ON d._source_file = wv._source_file GROUP BY d._source_file HAVING count(*) >= 2
UNION ALL
SELECT d._source_file, 'aq', count(*), max(av.variants), min(file_modified_at), max(file_modified_at)
FROM aq_docs d JOIN av ON d._source_file = av._source_file GROUP BY d._source_file HAVING count(*) >= 2
"""


def _file_version(prefix: str) -> str:
    """The version of ``_source_file``: the stamp right before ``.json``, after ``prefix``."""
    stamp = r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}"
    return (
        f"CASE WHEN regexp_matches(_source_file, '{prefix}{stamp}\\.json$') "
        f"THEN try_strptime(regexp_extract(_source_file, '({stamp})\\.json$', 1), '%Y-%m-%d_%H-%M-%S') END"
    )


STALE_SITES_SQL = r"""
WITH wv AS (
  SELECT site_id, max(v) AS newest_weather_version FROM (SELECT site_id, """ + _file_version("weather_") + r""" AS v FROM weather_docs)
  WHERE v IS NOT NULL GROUP BY site_id),
av AS (
  SELECT site_id, max(v) AS newest_aq_version FROM (SELECT site_id, """ + _file_version("aq_") + r""" AS v FROM aq_docs)
  WHERE v IS NOT NULL GROUP BY site_id),
ref AS (SELECT CAST(max(v) AS DATE) AS d FROM (SELECT newest_weather_version AS v FROM wv UNION ALL SELECT newest_aq_version FROM av)),
lags AS (
  SELECT l.site_id, wv.newest_weather_version, av.newest_aq_version,
    date_diff('day', CAST(wv.newest_weather_version AS DATE), ref.d) AS weather_days_behind,
    date_diff('day', CAST(av.newest_aq_version AS DATE), ref.d) AS aq_days_behind
  FROM locations l LEFT JOIN wv ON l.site_id = wv.site_id LEFT JOIN av ON l.site_id = av.site_id CROSS JOIN ref)
SELECT *, coalesce(weather_days_behind > 2, true) OR coalesce(aq_days_behind > 2, true) AS stale FROM lags
"""


def _landing_delays(table: str, prefix: str, feed: str) -> str:
    return r"""
SELECT site_id, '""" + feed + r"""' AS feed, count(*) AS files,
  count(*) FILTER (WHERE us > 86400000000) AS late_files,
  avg(us / 3600000000.0) AS mean_delay_hours, max(us / 3600000000.0) AS max_delay_hours
FROM (
  SELECT site_id, epoch_us(first_landed) - epoch_us(v) AS us FROM (
    SELECT _source_file, site_id, min(file_modified_at) AS first_landed, """ + _file_version(prefix) + r""" AS v
    FROM """ + table + r""" GROUP BY _source_file, site_id)
  WHERE v IS NOT NULL)
GROUP BY site_id
"""


LANDING_DELAYS_SQL = _landing_delays("weather_docs", "weather_", "weather") + " UNION ALL " + _landing_delays("aq_docs", "aq_", "aq")

# Each hour's fate by plain lookups: is there a newer file that day, is there a partner left.
HOUR_ACCOUNTING_SQL = "WITH " + NEWEST_WEATHER_CTE + "," + NEWEST_AIR_QUALITY_CTE + r""",
h AS (SELECT 'weather' AS feed, _source_file, site_id, time, source_file_timestamp AS v FROM w_hours
      UNION ALL SELECT 'aq', _source_file, site_id, time, source_file_timestamp FROM a_hours),
n AS (SELECT 'weather' AS feed, site_id, time FROM w_new UNION SELECT 'aq', site_id, time FROM a_new),
best AS (SELECT feed, site_id, CAST(time AS DATE) AS day, max(v) AS best FROM h WHERE time IS NOT NULL GROUP BY ALL),
f AS (
  SELECT h.*, CASE WHEN v IS NULL THEN 'unversioned' WHEN h.time IS NULL THEN 'untimed' WHEN v < best THEN 'superseded'
                   WHEN n.time IS NULL THEN 'unmatched' ELSE 'in_facts' END AS fate
  FROM h LEFT JOIN best ON best.feed = h.feed AND best.site_id = h.site_id AND best.day = CAST(h.time AS DATE)
  LEFT JOIN n ON n.feed != h.feed AND n.site_id = h.site_id AND n.time = h.time),
d AS (SELECT 'weather' AS feed, site_id, _source_file FROM w_docs UNION SELECT 'aq', site_id, _source_file FROM a_docs),
c AS (SELECT feed, site_id, count(*) AS files,
        count(*) FILTER (WHERE (feed, _source_file) NOT IN (SELECT (feed, _source_file) FROM h)) AS files_without_hours FROM d GROUP BY ALL)
SELECT c.feed, c.site_id, any_value(files) AS files, any_value(files_without_hours) AS files_without_hours, count(f.feed) AS hours,
  count(*) FILTER (WHERE fate = 'unversioned') AS unversioned, count(*) FILTER (WHERE fate = 'untimed') AS untimed,
  count(*) FILTER (WHERE fate = 'superseded') AS superseded, count(*) FILTER (WHERE fate = 'unmatched') AS unmatched,
  count(*) FILTER (WHERE fate = 'in_facts') AS in_facts
FROM c LEFT JOIN f ON c.feed = f.feed AND c.site_id = f.site_id GROUP BY c.feed, c.site_id
"""

ARCHIVE_SUPERSEDED_FILES_SQL = "WITH " + NEWEST_WEATHER_CTE + "," + NEWEST_AIR_QUALITY_CTE + r""",
h AS (SELECT 'weather' AS feed, _source_file, site_id, time, source_file_timestamp FROM w_hours
      UNION ALL SELECT 'aq', _source_file, site_id, time, source_file_timestamp FROM a_hours),
t AS (SELECT *, CAST(time AS DATE) AS day FROM h WHERE time IS NOT NULL AND source_file_timestamp IS NOT NULL)
SELECT feed, _source_file, source_file_timestamp, count(DISTINCT day) AS days, count(*) AS hours
FROM t WHERE (feed, _source_file) NOT IN (
  SELECT (a.feed, a._source_file) FROM t a
  WHERE a.source_file_timestamp = (SELECT max(b.source_file_timestamp) FROM t b WHERE b.feed = a.feed AND b.site_id = a.site_id AND b.day = a.day))
GROUP BY ALL
"""

FORECAST_ACCURACY_SQL = "WITH " + NEWEST_WEATHER_CTE + r""",
o AS (SELECT DISTINCT _source_file, utc_offset_seconds FROM w_docs),
h AS (SELECT w.site_id, source_file_timestamp AS v, time - to_seconds(utc_offset_seconds) AS instant, temperature_2m AS t, wind_speed_10m AS w, surface_pressure AS p
      FROM w_hours w JOIN o USING (_source_file) WHERE source_file_timestamp IS NOT NULL AND time IS NOT NULL AND utc_offset_seconds IS NOT NULL),
r AS (SELECT site_id, instant, v, avg(t) AS t, avg(w) AS w, avg(p) AS p FROM h WHERE v > instant GROUP BY site_id, instant, v
      QUALIFY v = max(v) OVER (PARTITION BY site_id, instant)),
e AS (SELECT h.site_id, CAST(floor(epoch(h.instant - h.v) / 3600) AS BIGINT) AS lead_hours, h.t - r.t AS t, h.w - r.w AS w, h.p - r.p AS p
      FROM h JOIN r ON h.site_id = r.site_id AND h.instant = r.instant WHERE h.v <= h.instant)
SELECT site_id, lead_hours, count(*) AS forecasts, avg(t) AS temperature_2m_bias, avg(abs(t)) AS temperature_2m_mae,
  avg(w) AS wind_speed_10m_bias, avg(abs(w)) AS wind_speed_10m_mae, avg(p) AS surface_pressure_bias, avg(abs(p)) AS surface_pressure_mae
FROM e GROUP BY ALL
"""

# A local hour is skipped if taking it to UTC and back gives another one.
BACKFILL_REQUESTS_SQL = "WITH " + NEWEST_WEATHER_CTE + "," + NEWEST_AIR_QUALITY_CTE + r""",
f AS (SELECT DISTINCT w.site_id, w.time FROM w_new w JOIN a_new a ON w.site_id = a.site_id AND w.time = a.time),
s AS (SELECT site_id, min(CAST(time AS DATE)) AS d0, max(CAST(time AS DATE)) AS d1 FROM f GROUP BY 1),
g AS (SELECT site_id, timezone, unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS time
      FROM s JOIN locations USING (site_id)),
known AS (SELECT name FROM pg_timezone_names()),
m AS (SELECT g.site_id, CAST(g.time AS DATE) AS day, count(*) AS n FROM g LEFT JOIN f ON g.site_id = f.site_id AND g.time = f.time
      WHERE f.time IS NULL AND (g.timezone NOT IN (SELECT name FROM known) OR timezone(g.timezone, timezone(g.timezone, g.time)) = g.time)
      GROUP BY ALL),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY site_id ORDER BY day) AS INTEGER) AS island FROM m)
SELECT l.site_id, l.latitude, l.longitude, l.timezone, min(day) AS start_date, max(day) AS end_date, count(*) AS days, CAST(sum(n) AS BIGINT) AS missing_hours
FROM r JOIN locations l ON l.site_id = r.site_id GROUP BY l.site_id, l.latitude, l.longitude, l.timezone, island
"""
