"""Reference SQL (DuckDB dialect) for the landing-listing jobs."""

# A version stamp: the UTC fetch time written as yyyy-MM-dd_HH-mm-ss.
STAMP = "[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}"

FILE_LINEAGE_SQL = r"""
WITH p AS (SELECT path, count(*) AS copies FROM landed_files GROUP BY path),
n AS (SELECT *, regexp_extract(path, '[^/]*$') AS file_name,
             CASE WHEN regexp_matches(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder FROM p)
SELECT path, file_name,
  CASE WHEN regexp_matches(folder, '(^|/)site_id=(-?[0-9]+)(/|$)')
       THEN TRY_CAST(regexp_extract(folder, '(^|/)site_id=(-?[0-9]+)(/|$)', 2) AS BIGINT) END AS site_id,
  CASE WHEN starts_with(file_name, 'weather_') AND ends_with(file_name, '.json') THEN 'weather'
       WHEN starts_with(file_name, 'aq_') AND ends_with(file_name, '.json') THEN 'aq' END AS feed,
  CASE WHEN regexp_matches(path, '(weather_|aq_)""" + STAMP + r"""\.json$')
       THEN try_strptime(regexp_extract(path, '(""" + STAMP + r""")\.json$', 1), '%Y-%m-%d_%H-%M-%S') END AS version,
  copies
FROM n
"""

# First landing of each path (identical rows once); feed files whose body is
# empty, not valid JSON, or valid JSON that is not an object.
QUARANTINE_CORRUPT_FILES_SQL = r"""
WITH f AS (
  SELECT DISTINCT * EXCLUDE (first_at) FROM (
    SELECT *, min(modified_at) OVER (PARTITION BY path) AS first_at FROM landed_files) WHERE modified_at = first_at),
n AS (SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM f),
feeds AS (SELECT *, CASE WHEN starts_with(file_name, 'weather_') AND ends_with(file_name, '.json') THEN 'weather'
                         WHEN starts_with(file_name, 'aq_') AND ends_with(file_name, '.json') THEN 'aq' END AS feed FROM n)
SELECT path, feed, CASE WHEN length(body) = 0 THEN 'empty' ELSE 'malformed' END AS reason, size_bytes, modified_at
FROM feeds
WHERE feed IS NOT NULL AND (length(body) = 0 OR NOT coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false))
"""
