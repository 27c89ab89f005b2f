"""Reference SQL (DuckDB dialect) for the fact-based jobs.

Each statement is an independent, direct formulation of what a job returns,
over the stored tables registered as views under their names.  Tests run it
next to the Spark job and compare the rows.
"""

import re

# Newest weather hours: earliest landing per path, identical rows once, lists
# zipped by position, version from the file name, greatest version per site/day.
NEWEST_WEATHER_CTE = r"""
w_docs AS (
  SELECT DISTINCT * EXCLUDE (first_landed) FROM (
    SELECT *, min(file_modified_at) OVER (PARTITION BY _source_file) AS first_landed FROM weather_docs)
  WHERE file_modified_at = first_landed
),
w_pos AS (
  SELECT *, unnest(range(greatest(len(hourly.time), len(hourly.temperature_2m), len(hourly.relative_humidity_2m),
      len(hourly.apparent_temperature), len(hourly.wind_speed_10m), len(hourly.surface_pressure),
      len(hourly.cloud_cover), len(hourly.uv_index)))) AS i
  FROM w_docs
  WHERE hourly.time IS NOT NULL AND hourly.temperature_2m IS NOT NULL AND hourly.relative_humidity_2m IS NOT NULL
    AND hourly.apparent_temperature IS NOT NULL AND hourly.wind_speed_10m IS NOT NULL
    AND hourly.surface_pressure IS NOT NULL AND hourly.cloud_cover IS NOT NULL AND hourly.uv_index IS NOT NULL
),
w_hours AS (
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
    CASE WHEN regexp_matches(_source_file, 'weather_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json$')
         THEN try_strptime(regexp_extract(_source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.json$', 1),
                           '%Y-%m-%d_%H-%M-%S') END AS source_file_timestamp
  FROM w_pos
),
w_new AS (
  SELECT * EXCLUDE (best) FROM (
    SELECT *, max(source_file_timestamp) OVER (PARTITION BY site_id, CAST(time AS DATE)) AS best
    FROM w_hours WHERE source_file_timestamp IS NOT NULL)
  WHERE source_file_timestamp = best
)
"""

# The same for air quality.
NEWEST_AIR_QUALITY_CTE = r"""
a_docs AS (
  SELECT DISTINCT * EXCLUDE (first_landed) FROM (
    SELECT *, min(file_modified_at) OVER (PARTITION BY _source_file) AS first_landed FROM aq_docs)
  WHERE file_modified_at = first_landed
),
a_pos AS (
  SELECT *, unnest(range(greatest(len(hourly.time), len(hourly.pm2_5), len(hourly.ozone), len(hourly.european_aqi)))) AS i
  FROM a_docs
  WHERE hourly.time IS NOT NULL AND hourly.pm2_5 IS NOT NULL AND hourly.ozone IS NOT NULL AND hourly.european_aqi IS NOT NULL
),
a_hours AS (
  SELECT _source_file, site_id,
    CASE WHEN regexp_full_match(hourly.time[i + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
         THEN try_strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M') END AS time,
    hourly.pm2_5[i + 1] AS pm2_5,
    hourly.ozone[i + 1] AS ozone,
    hourly.european_aqi[i + 1] AS european_aqi,
    CASE WHEN regexp_matches(_source_file, 'aq_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json$')
         THEN try_strptime(regexp_extract(_source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.json$', 1),
                           '%Y-%m-%d_%H-%M-%S') END AS source_file_timestamp
  FROM a_pos
),
a_new AS (
  SELECT * EXCLUDE (best) FROM (
    SELECT *, max(source_file_timestamp) OVER (PARTITION BY site_id, CAST(time AS DATE)) AS best
    FROM a_hours WHERE source_file_timestamp IS NOT NULL)
  WHERE source_file_timestamp = best
)
"""

# Facts: feeds paired on site and time, previous-row pressure delta per site.
FACTS_CTE = (
    "WITH "
    + NEWEST_WEATHER_CTE
    + ","
    + NEWEST_AIR_QUALITY_CTE
    + r""",
aligned AS (
  SELECT w.site_id, w.time, w.temperature_2m, w.relative_humidity_2m, w.apparent_temperature, w.wind_speed_10m,
         w.surface_pressure, w.cloud_cover, w.uv_index, a.pm2_5, a.ozone, a.european_aqi
  FROM w_new w JOIN a_new a ON w.site_id = a.site_id AND w.time = a.time
),
facts AS (
  SELECT *,
    surface_pressure - lag(surface_pressure) OVER (PARTITION BY site_id ORDER BY time,
      temperature_2m NULLS FIRST, relative_humidity_2m NULLS FIRST, apparent_temperature NULLS FIRST,
      wind_speed_10m NULLS FIRST, cloud_cover NULLS FIRST, uv_index NULLS FIRST,
      pm2_5 NULLS FIRST, ozone NULLS FIRST, european_aqi NULLS FIRST, surface_pressure NULLS FIRST) AS surface_pressure_delta,
    'trapezoid' AS thresholds_id
  FROM aligned
)
"""
)

HOURLY_FACTS_SQL = FACTS_CTE + "SELECT * FROM facts"

ALIGNED_FEEDS_SQL = FACTS_CTE + "SELECT * FROM aligned"

PRESSURE_DELTA_SQL = (
    "WITH "
    + NEWEST_WEATHER_CTE
    + r"""
SELECT site_id, time, surface_pressure,
  surface_pressure - lag(surface_pressure) OVER (PARTITION BY site_id ORDER BY time, surface_pressure NULLS FIRST)
    AS surface_pressure_delta
FROM w_new WHERE time IS NOT NULL
"""
)

PRESSURE_CHANGE_24H_SQL = (
    "WITH "
    + NEWEST_WEATHER_CTE
    + r""",
kept AS (SELECT * FROM w_new WHERE time IS NOT NULL)
SELECT k.site_id, k.time, k.surface_pressure,
  k.surface_pressure - (SELECT max(e.surface_pressure) FROM kept e
                        WHERE e.site_id = k.site_id AND e.time = k.time - INTERVAL 24 HOURS) AS surface_pressure_change_24h
FROM kept k
"""
)

TIME_DIM_SQL = FACTS_CTE + r"""
SELECT DISTINCT time, CAST(time AS DATE) AS day, CAST(weekofyear(time) AS INTEGER) AS week,
  CAST(month(time) AS INTEGER) AS month, CAST(year(time) AS INTEGER) AS year
FROM facts WHERE time IS NOT NULL
"""

# Trapezoid score written out per KPI: clamp(min(rise, fall), 0, 1), NULL for NULL.
KPI_SCORES_SQL = FACTS_CTE + r"""
SELECT site_id, time,
  CASE WHEN apparent_temperature IS NOT NULL THEN least(greatest(least((apparent_temperature - 10) / 5.0, (26 - apparent_temperature) / 4.0), 0.0), 1.0) END AS apparent_temperature_score,
  CASE WHEN surface_pressure IS NOT NULL THEN least(greatest((surface_pressure - 1010) / 10.0, 0.0), 1.0) END AS surface_pressure_score,
  CASE WHEN surface_pressure_delta IS NOT NULL THEN least(greatest((surface_pressure_delta + 5) / 8.0, 0.0), 1.0) END AS surface_pressure_delta_score,
  CASE WHEN european_aqi IS NOT NULL THEN least(greatest((100 - european_aqi) / 75.0, 0.0), 1.0) END AS european_aqi_score,
  CASE WHEN cloud_cover IS NOT NULL THEN least(greatest((90 - cloud_cover) / 40.0, 0.0), 1.0) END AS cloud_cover_score,
  CASE WHEN relative_humidity_2m IS NOT NULL THEN least(greatest(least((relative_humidity_2m - 30) / 10.0, (80 - relative_humidity_2m) / 20.0), 0.0), 1.0) END AS relative_humidity_2m_score,
  CASE WHEN wind_speed_10m IS NOT NULL THEN least(greatest(least((wind_speed_10m - 0) / 12.0, (39 - wind_speed_10m) / 20.0), 0.0), 1.0) END AS wind_speed_10m_score
FROM facts
"""

APPARENT_TEMPERATURE_SCORE_SQL = FACTS_CTE + r"""
SELECT site_id, time, apparent_temperature,
  CASE WHEN apparent_temperature IS NOT NULL THEN least(greatest(least((apparent_temperature - 10) / 5.0, (26 - apparent_temperature) / 4.0), 0.0), 1.0) END AS apparent_temperature_score
FROM facts
"""

PRESSURE_SLOPE_SCORES_SQL = FACTS_CTE + r""",
with_change AS (
  SELECT f.site_id, f.time, f.surface_pressure_delta AS delta,
    f.surface_pressure - (SELECT max(e.surface_pressure) FROM facts e
                          WHERE e.site_id = f.site_id AND e.time = f.time - INTERVAL 24 HOURS) AS change_24h
  FROM facts f
)
SELECT site_id, time, delta,
  CASE WHEN delta IS NOT NULL THEN least(greatest((delta + 5) / 8.0, 0.0), 1.0) END AS delta_score,
  change_24h,
  CASE WHEN change_24h IS NOT NULL THEN least(greatest((change_24h + 5) / 8.0, 0.0), 1.0) END AS change_24h_score
FROM with_change
"""

RANGE_FLAGS_SQL = FACTS_CTE + r"""
SELECT site_id, time,
  apparent_temperature BETWEEN -20 AND 45 AS apparent_temperature_in_range,
  surface_pressure BETWEEN 954.4 AND 1060.8 AS surface_pressure_in_range,
  wind_speed_10m BETWEEN 0 AND 118 AS wind_speed_10m_in_range,
  surface_pressure_delta BETWEEN -5 AND 5 AS surface_pressure_delta_in_range
FROM facts
"""

RANGE_VIOLATION_SUMMARY_SQL = FACTS_CTE + r"""
SELECT site_id, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month, count(*) AS facts,
  count(*) FILTER (WHERE apparent_temperature NOT BETWEEN -20 AND 45) AS apparent_temperature_out,
  count(*) FILTER (WHERE surface_pressure NOT BETWEEN 954.4 AND 1060.8) AS surface_pressure_out,
  count(*) FILTER (WHERE wind_speed_10m NOT BETWEEN 0 AND 118) AS wind_speed_10m_out
FROM facts GROUP BY ALL
"""

ATTACH_CALENDAR_SQL = FACTS_CTE + r"""
SELECT site_id, time, CAST(time AS DATE) AS day, CAST(weekofyear(time) AS INTEGER) AS week,
  CAST(month(time) AS INTEGER) AS month, CAST(year(time) AS INTEGER) AS year, CAST(isoyear(time) AS INTEGER) AS iso_year
FROM facts
"""

FACTS_WITH_LOCATIONS_SQL = FACTS_CTE + r"""
SELECT f.site_id, f.time, l.site_name, l.latitude, l.longitude, l.timezone, f.apparent_temperature, f.european_aqi
FROM facts f JOIN locations l ON f.site_id = l.site_id
"""

DAILY_HOUR_COVERAGE_SQL = FACTS_CTE + r""",
span AS (SELECT site_id, min(CAST(time AS DATE)) AS d0, max(CAST(time AS DATE)) AS d1 FROM facts GROUP BY site_id),
days AS (SELECT s.site_id, CAST(unnest(generate_series(s.d0, s.d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span s),
counts AS (SELECT site_id, CAST(time AS DATE) AS day, count(DISTINCT time) AS n FROM facts GROUP BY ALL)
SELECT d.site_id, trim(l.site_name, ' ' || chr(9) || chr(10) || chr(13)) AS site_name, d.day, coalesce(c.n, 0) AS fact_hours
FROM days d JOIN locations l ON d.site_id = l.site_id LEFT JOIN counts c ON c.site_id = d.site_id AND c.day = d.day
"""

UNMATCHED_FEED_HOURS_SQL = (
    "WITH "
    + NEWEST_WEATHER_CTE
    + ","
    + NEWEST_AIR_QUALITY_CTE
    + r""",
w AS (SELECT site_id, time, count(*) AS n FROM w_new WHERE time IS NOT NULL GROUP BY ALL),
a AS (SELECT site_id, time, count(*) AS n FROM a_new WHERE time IS NOT NULL GROUP BY ALL)
SELECT site_id, time, 'weather' AS feed, n AS rows FROM w WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.site_id = w.site_id AND a.time = w.time)
UNION ALL
SELECT site_id, time, 'aq' AS feed, n AS rows FROM a WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.site_id = a.site_id AND w.time = a.time)
"""
)


def _rollup_sql(group_select: str, group_by: str) -> str:
    measures = [
        "temperature_2m", "relative_humidity_2m", "apparent_temperature", "wind_speed_10m", "surface_pressure",
        "cloud_cover", "uv_index", "pm2_5", "ozone", "european_aqi",
    ]
    aggs = ",\n  ".join(
        f"min(CAST({m} AS DOUBLE)) AS {m}_min, max(CAST({m} AS DOUBLE)) AS {m}_max, avg(CAST({m} AS DOUBLE)) AS {m}_mean"
        for m in measures
    )
    return FACTS_CTE + f"SELECT site_id, {group_select}, count(*) AS hours,\n  {aggs}\nFROM facts GROUP BY site_id, {group_by}"


CALENDAR_ROLLUP_DAY_SQL = _rollup_sql("CAST(time AS DATE) AS day", "CAST(time AS DATE)")
CALENDAR_ROLLUP_ISO_WEEK_SQL = _rollup_sql(
    "CAST(isoyear(time) AS INTEGER) AS iso_year, CAST(weekofyear(time) AS INTEGER) AS week", "isoyear(time), weekofyear(time)"
)
CALENDAR_ROLLUP_MONTH_SQL = _rollup_sql(
    "CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month", "year(time), month(time)"
)

KPI_DAILY_SCORES_SQL = (
    "WITH scores AS ("
    + KPI_SCORES_SQL
    + r""")
SELECT site_id, CAST(time AS DATE) AS day, count(*) AS hours,
  avg(apparent_temperature_score) AS apparent_temperature_score_mean,
  avg(surface_pressure_score) AS surface_pressure_score_mean,
  avg(surface_pressure_delta_score) AS surface_pressure_delta_score_mean,
  avg(european_aqi_score) AS european_aqi_score_mean,
  avg(cloud_cover_score) AS cloud_cover_score_mean,
  avg(relative_humidity_2m_score) AS relative_humidity_2m_score_mean,
  avg(wind_speed_10m_score) AS wind_speed_10m_score_mean
FROM scores GROUP BY ALL
"""
)

KPI_WEEKLY_SCORES_SQL = (
    "WITH scores AS ("
    + KPI_SCORES_SQL
    + r""")
SELECT site_id, CAST(isoyear(time) AS INTEGER) AS iso_year, CAST(weekofyear(time) AS INTEGER) AS week, count(*) AS hours,
  avg(apparent_temperature_score) AS apparent_temperature_score_mean,
  avg(surface_pressure_score) AS surface_pressure_score_mean,
  avg(surface_pressure_delta_score) AS surface_pressure_delta_score_mean,
  avg(european_aqi_score) AS european_aqi_score_mean,
  avg(cloud_cover_score) AS cloud_cover_score_mean,
  avg(relative_humidity_2m_score) AS relative_humidity_2m_score_mean,
  avg(wind_speed_10m_score) AS wind_speed_10m_score_mean
FROM scores GROUP BY ALL
"""
)

# The one-row thresholds dimension: the documented trapezoid bounds, one
# column per present slope bound and peak bound.
THRESHOLDS_DIM_SQL = r"""
SELECT 'trapezoid' AS thresholds_id,
  10 AS apparent_temperature_pos_slope_start, 15 AS apparent_temperature_pos_slope_end,
  22 AS apparent_temperature_neg_slope_start, 26 AS apparent_temperature_neg_slope_end,
  15 AS apparent_temperature_peak_start, 22 AS apparent_temperature_peak_end,
  1010 AS surface_pressure_pos_slope_start, 1020 AS surface_pressure_pos_slope_end,
  1020 AS surface_pressure_peak_start, 1030 AS surface_pressure_peak_end,
  -5 AS surface_pressure_delta_pos_slope_start, 3 AS surface_pressure_delta_pos_slope_end,
  3 AS surface_pressure_delta_peak_start, 5 AS surface_pressure_delta_peak_end,
  25 AS european_aqi_neg_slope_start, 100 AS european_aqi_neg_slope_end,
  0 AS european_aqi_peak_start, 25 AS european_aqi_peak_end,
  50 AS cloud_cover_neg_slope_start, 90 AS cloud_cover_neg_slope_end,
  0 AS cloud_cover_peak_start, 50 AS cloud_cover_peak_end,
  30 AS relative_humidity_2m_pos_slope_start, 40 AS relative_humidity_2m_pos_slope_end,
  60 AS relative_humidity_2m_neg_slope_start, 80 AS relative_humidity_2m_neg_slope_end,
  40 AS relative_humidity_2m_peak_start, 60 AS relative_humidity_2m_peak_end,
  0 AS wind_speed_10m_pos_slope_start, 12 AS wind_speed_10m_pos_slope_end,
  19 AS wind_speed_10m_neg_slope_start, 39 AS wind_speed_10m_neg_slope_end,
  12 AS wind_speed_10m_peak_start, 19 AS wind_speed_10m_peak_end
"""

ATTACH_THRESHOLDS_SQL = FACTS_CTE + r"""
SELECT f.site_id, f.time, d.*
FROM facts f JOIN (""" + THRESHOLDS_DIM_SQL + r""") d ON f.thresholds_id = d.thresholds_id
"""


def _partial(sql: str) -> str:
    """`sql` with one hour per element of ``time``, whichever measure lists a document lacks."""
    sql = re.sub(r"unnest\(range\(greatest\(len\(hourly\.time\).*?\)\)\)\) AS i", "unnest(range(len(hourly.time))) AS i", sql, flags=re.DOTALL)
    return re.sub(r"(WHERE hourly\.time IS NOT NULL)(\s+AND hourly\.\w+ IS NOT NULL)+", r"\1", sql)


# Every element of a document's time list is an hour, with NULL for what the document lacks.
FACTS_FROM_PARTIAL_DOCUMENTS_SQL = _partial(HOURLY_FACTS_SQL)
