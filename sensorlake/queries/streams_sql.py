"""DuckDB reference queries defining the expected final output of the streaming jobs."""

from sensorlake.queries.common_sql import (
    BOARDINGS,
    KPI_AGGREGATES,
    FLAT_COLUMNS,
    GOLD,
    MEASUREMENT_TIEBREAKERS,
    MEASURED,
    PM25,
    TIMED,
    VALID_ITEMS,
    stop_stations,
)

_ON_TIME_PREDICATE = "last_updated <= utc_timestamp + INTERVAL 24 HOUR"

LANDED_ITEMS = f"WITH {VALID_ITEMS} SELECT {FLAT_COLUMNS}, batch_id FROM valid_items"

LIVE_KPIS = f"WITH {GOLD} SELECT {KPI_AGGREGATES}, max(utc_timestamp) AS newest_reading FROM gold"

LATEST_PER_SENSOR = f"""
WITH {TIMED}
FROM timed QUALIFY row_number() OVER (
  PARTITION BY location_id, sensor_id ORDER BY utc_timestamp DESC, batch_id, {MEASUREMENT_TIEBREAKERS}) = 1
"""

HOURLY_MEANS = f"""
WITH {MEASURED}
SELECT location_id, pollutant, hour_start, count(*) AS readings,
  avg(measurement_value) AS mean_value, max(measurement_value) AS max_value
FROM measured WHERE {_ON_TIME_PREDICATE} GROUP BY ALL
"""

LIMIT_ALERTS = f"""
WITH {MEASURED}, high AS (
  SELECT sensor_id, hour_start, avg(measurement_value) AS level
  FROM measured JOIN pollutants USING (pollutant) WHERE {_ON_TIME_PREDICATE}
  GROUP BY 1, 2 HAVING level > any_value(daily_limit)
), islands AS (
  SELECT *,
    hour_start - to_hours(row_number() OVER (PARTITION BY sensor_id ORDER BY hour_start)) AS island
  FROM high
)
SELECT sensor_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
  count(*)::INT AS hour_count, max(level) AS peak_mean
FROM islands GROUP BY sensor_id, island HAVING hour_count >= 3
"""

STATION_SESSIONS = f"""
WITH {GOLD}, steps AS (
  SELECT location_id, utc_timestamp,
    utc_timestamp - INTERVAL 3 HOUR
      > lag(utc_timestamp) OVER (PARTITION BY location_id ORDER BY utc_timestamp) AS after_silence
  FROM gold WHERE location_id IS NOT NULL AND {_ON_TIME_PREDICATE}
), islands AS (
  SELECT *,
    count(*) FILTER (after_silence) OVER (PARTITION BY location_id ORDER BY utc_timestamp) AS island
  FROM steps
)
SELECT location_id, min(utc_timestamp) AS session_start, max(utc_timestamp) AS session_end,
  count(*) AS readings
FROM islands GROUP BY location_id, island
"""

TRANSIT_JOIN = f"""
WITH {BOARDINGS}, {stop_stations(1000)}, {PM25}
SELECT stop_id, location_id, hour_start, boardings, count(*) AS readings,
  avg(measurement_value) AS pm25_mean
FROM boardings JOIN stop_stations USING (stop_id) JOIN pm25 USING (location_id, hour_start)
GROUP BY ALL
"""
