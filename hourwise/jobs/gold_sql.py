"""Reference SQL (DuckDB dialect) for the jobs that store and stream tables."""

# The bronze weather table with its two structs given one column per field.
FLAT_WEATHER_DOCS_SQL = r"""
SELECT _source_file, site_id, latitude, longitude, generationtime_ms, utc_offset_seconds, timezone,
  timezone_abbreviation, elevation,
  hourly_units.time AS hourly_units_time, hourly_units.temperature_2m AS hourly_units_temperature_2m,
  hourly_units.relative_humidity_2m AS hourly_units_relative_humidity_2m,
  hourly_units.apparent_temperature AS hourly_units_apparent_temperature,
  hourly_units.wind_speed_10m AS hourly_units_wind_speed_10m,
  hourly_units.surface_pressure AS hourly_units_surface_pressure,
  hourly_units.cloud_cover AS hourly_units_cloud_cover, hourly_units.uv_index AS hourly_units_uv_index,
  hourly.time AS hourly_time, hourly.temperature_2m AS hourly_temperature_2m,
  hourly.relative_humidity_2m AS hourly_relative_humidity_2m, hourly.apparent_temperature AS hourly_apparent_temperature,
  hourly.wind_speed_10m AS hourly_wind_speed_10m, hourly.surface_pressure AS hourly_surface_pressure,
  hourly.cloud_cover AS hourly_cloud_cover, hourly.uv_index AS hourly_uv_index,
  file_modified_at
FROM weather_docs
"""

# A snapshot holds exactly the rows of the batch result it stores.
LOCATIONS_SNAPSHOT_SQL = "SELECT * FROM locations"
