"""DuckDB reference queries defining the expected output of the transit reports."""

from sensorlake.queries.common_sql import (
    BOARDINGS,
    GOLD,
    LOADS,
    MEASURED,
    PM25,
    correlation,
    stop_stations,
)

NEAREST_STATION_PER_STOP = f"""
WITH {stop_stations(5000)}
SELECT stop_id, first(location_id ORDER BY distance_m, location_id) AS location_id,
  min(distance_m) AS distance_m, count(location_id) AS stations_in_reach
FROM transit_stops LEFT JOIN stop_stations USING (stop_id) GROUP BY stop_id
"""

POLLUTION_CORRELATION = f"""
WITH {LOADS}, {MEASURED}, levels AS (
  SELECT location_id, pollutant, hour_start, avg(measurement_value) AS level
  FROM measured GROUP BY ALL
)
SELECT l.location_id, pollutant, lag_hours, count(*) AS pairs,
  {correlation("riders", "level")} AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_hours FROM loads) l
JOIN levels p ON p.location_id = l.location_id AND p.hour_start = l.hour_start + to_hours(lag_hours)
GROUP BY 1, 2, 3 HAVING pairs >= 24
"""

BOARDINGS_WITH_LATEST_READING = f"""
WITH {BOARDINGS}, {GOLD}, {stop_stations(2000)}, links AS (
  SELECT stop_id, first(location_id ORDER BY distance_m, location_id) AS location_id
  FROM stop_stations WHERE location_id IN (SELECT location_id FROM sensors WHERE pollutant = 'pm25')
  GROUP BY stop_id
), readings AS (
  FROM gold WHERE isfinite(measurement_value) AND measurement_value >= 0
    AND sensor_id IN (SELECT sensor_id FROM sensors WHERE pollutant = 'pm25')
)
SELECT stop_id, hour_start, boardings, links.location_id, max(utc_timestamp) AS reading_time,
  first(measurement_value ORDER BY utc_timestamp DESC, measurement_value) AS pm25
FROM boardings LEFT JOIN links USING (stop_id)
LEFT JOIN readings r ON r.location_id = links.location_id
  AND utc_timestamp BETWEEN hour_start - INTERVAL 3 HOUR AND hour_start
GROUP BY 1, 2, 3, 4
"""

STOP_PM25_INTERPOLATION = f"""
WITH {stop_stations(5000)}, {PM25},
days AS (SELECT location_id, reading_date, avg(measurement_value) AS level FROM pm25 GROUP BY ALL)
SELECT stop_id, reading_date, count(*) AS station_count,
  sum(level * weight) / sum(weight) AS pm25_estimate
FROM (SELECT *, 1 / pow(greatest(distance_m, 100), 2) AS weight FROM stop_stations)
JOIN days USING (location_id) GROUP BY ALL
"""

RIDER_EXPOSURE = f"""
WITH {BOARDINGS}, {stop_stations(2000)}, {PM25}, levels AS (
  SELECT stop_id, hour_start, avg(measurement_value) AS level
  FROM stop_stations JOIN pm25 USING (location_id) GROUP BY ALL
), days AS (
  SELECT coalesce(transport_mode, 'unknown') AS mode, hour_start::DATE AS travel_date,
    sum(boardings)::BIGINT AS everyone,
    coalesce(sum(boardings) FILTER (level IS NOT NULL), 0)::BIGINT AS covered,
    sum(boardings * level) AS dose
  FROM boardings JOIN transit_stops USING (stop_id) LEFT JOIN levels USING (stop_id, hour_start)
  GROUP BY 1, 2
)
SELECT mode AS transport_mode, travel_date, everyone AS boardings, covered AS covered_boardings,
  dose / nullif(covered, 0) AS mean_exposure
FROM days
"""
