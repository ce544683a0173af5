"""DuckDB reference queries for the sensor reports."""

from sensorlake.queries.common_sql import (
    GOLD,
    HAS_KEY,
    HAS_VALID_POSITION,
    KEY_COLUMNS,
    USABLE,
)

_HOURLY_MEANS_CTE = f"""hours AS (
  WITH {USABLE}
  SELECT sensor_id, hour_start, avg(measurement_value) AS level FROM usable GROUP BY ALL
)"""

POSITION_HISTORY = f"""
WITH {GOLD}, positions AS (
  SELECT sensor_id, utc_timestamp, latitude, longitude FROM gold
  WHERE sensor_id IS NOT NULL AND utc_timestamp IS NOT NULL AND {HAS_VALID_POSITION}
  QUALIFY row_number() OVER (PARTITION BY sensor_id, utc_timestamp ORDER BY latitude, longitude) = 1
), islands AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY utc_timestamp)
    - row_number() OVER (
        PARTITION BY sensor_id, latitude, longitude ORDER BY utc_timestamp) AS island
  FROM positions
)
SELECT sensor_id, min(utc_timestamp) AS valid_from,
  lead(min(utc_timestamp)) OVER (PARTITION BY sensor_id ORDER BY min(utc_timestamp)) AS valid_to,
  latitude, longitude, count(*) AS instants
FROM islands GROUP BY sensor_id, latitude, longitude, island
"""

SENSOR_FRESHNESS = f"""
WITH {GOLD}, seen AS (
  SELECT sensor_id, max(utc_timestamp) AS last_reading,
    count(DISTINCT date_trunc('hour', utc_timestamp))
      FILTER (utc_timestamp >= TIMESTAMP '2024-02-26') AS hours
  FROM gold WHERE utc_timestamp < TIMESTAMP '2024-03-04' GROUP BY ALL
)
SELECT sensor_id, location_id, last_reading,
  CASE WHEN last_reading IS NULL THEN 'never'
       WHEN last_reading >= TIMESTAMP '2024-03-03' THEN 'fresh'
       WHEN last_reading >= TIMESTAMP '2024-02-26' THEN 'stale' ELSE 'dead' END AS freshness,
  coalesce(hours, 0)::INT AS hours_last_week
FROM sensors LEFT JOIN seen USING (sensor_id)
"""

REPORTING_GAPS = f"""
WITH {GOLD}, steps AS (
  SELECT location_id, sensor_id,
    lag(utc_timestamp) OVER (
      PARTITION BY location_id, sensor_id ORDER BY utc_timestamp) AS gap_start,
    utc_timestamp AS gap_end
  FROM gold WHERE {HAS_KEY}
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM steps WHERE gap_end > gap_start + INTERVAL 3 HOUR
"""

BACKFILL_REQUESTS = f"""
WITH gaps AS ({REPORTING_GAPS}), openings AS (
  SELECT DISTINCT location_id, gap_start AS request_from FROM gaps g WHERE NOT EXISTS (
    FROM gaps earlier WHERE earlier.location_id = g.location_id
      AND earlier.gap_start < g.gap_start AND earlier.gap_end >= g.gap_start)
)
SELECT g.location_id, request_from, max(gap_end) AS request_to, count(*) AS gaps
FROM gaps g ASOF JOIN openings o ON o.location_id = g.location_id AND gap_start >= request_from
GROUP BY ALL
"""

STUCK_RUNS = f"""
WITH {GOLD}, lowest AS (
  SELECT {KEY_COLUMNS}, min(measurement_value) AS measurement_value FROM gold
  WHERE {HAS_KEY} AND isfinite(measurement_value) GROUP BY ALL
), islands AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, sensor_id ORDER BY utc_timestamp)
    - row_number() OVER (
        PARTITION BY location_id, sensor_id, measurement_value ORDER BY utc_timestamp) AS island
  FROM lowest
)
SELECT location_id, sensor_id, min(utc_timestamp) AS run_start, max(utc_timestamp) AS run_end,
  count(*) AS instants, measurement_value
FROM islands GROUP BY location_id, sensor_id, measurement_value, island HAVING instants >= 6
"""

SPIKE_OUTLIERS = f"""
WITH {USABLE}, medians AS (
  SELECT sensor_id, median(measurement_value) AS sensor_median FROM usable
  GROUP BY ALL HAVING count(*) >= 24
), scales AS (
  SELECT sensor_id, sensor_median, median(abs(measurement_value - sensor_median)) AS spread
  FROM usable JOIN medians USING (sensor_id) GROUP BY ALL HAVING spread > 0
)
SELECT DISTINCT sensor_id, utc_timestamp, measurement_value, sensor_median,
  (measurement_value - sensor_median) / (1.4826::DOUBLE * spread) AS score
FROM usable JOIN scales USING (sensor_id) WHERE abs(score) > 6
"""

ROLLING_24H_MEAN = f"""
WITH {_HOURLY_MEANS_CTE}
SELECT sensor_id, hour_start, level AS hour_mean, (count(*) OVER past)::INT AS hours_in_window,
  avg(level) OVER past AS mean_24h
FROM hours WINDOW past AS (
  PARTITION BY sensor_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
"""

HOURLY_GAP_FILL = f"""
WITH {_HOURLY_MEANS_CTE}, steps AS (
  SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS apart,
    lead(level) OVER series AS next_level
  FROM hours WINDOW series AS (PARTITION BY sensor_id ORDER BY hour_start)
)
SELECT sensor_id, hour_start, level AS hour_value, false AS filled FROM hours
UNION ALL
SELECT sensor_id, hour_start + to_hours(step), level + (next_level - level) * step / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM steps WHERE apart <= 6)
"""

SERIES_DOWNSAMPLE = f"""
WITH {GOLD}
SELECT sensor_id, time_bucket(INTERVAL 6 HOUR, utc_timestamp) AS bucket_start, count(*) AS readings,
  first(measurement_value ORDER BY utc_timestamp, measurement_value) AS first_value,
  first(measurement_value ORDER BY utc_timestamp DESC, measurement_value) AS last_value,
  min(measurement_value) AS min_value, max(measurement_value) AS max_value
FROM gold WHERE sensor_id IS NOT NULL AND utc_timestamp IS NOT NULL AND NOT isnan(measurement_value)
GROUP BY ALL
"""
