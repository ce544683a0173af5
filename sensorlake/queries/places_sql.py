"""DuckDB reference queries for the station, search area and map reports."""

from sensorlake.queries.common_sql import (
    AREA_STATIONS,
    KPI_AGGREGATES,
    GOLD,
    HAS_VALID_POSITION,
    MEASURED,
    NEAR_CENTRE,
    PM25,
    RUN_TIME,
    STATION_LEVELS,
    correlation,
    distance,
    filter_valid_positions,
)

_NEIGHBOUR_PAIRS_CTE = f"""neighbours AS (
  SELECT a.location_id AS location_a, b.location_id AS location_b,
    {distance("a", "b")} AS distance_m
  FROM {filter_valid_positions("stations")} a JOIN {filter_valid_positions("stations")} b ON {distance("a", "b")} <= 2000
)"""

STATIONS_WITHIN_RADIUS = f"WITH {NEAR_CENTRE} FROM near_centre"

NEAREST_STATIONS_PER_AREA = f"""
WITH {AREA_STATIONS}
SELECT area_id,
  (row_number() OVER (PARTITION BY area_id ORDER BY distance_m, location_id))::INT AS seq_no,
  location_id, distance_m
FROM area_stations QUALIFY seq_no <= 5
"""

AREA_WEEKLY_KPIS = f"""
WITH {AREA_STATIONS}, {GOLD},
sizes AS (SELECT area_id, count(*) AS n FROM area_stations GROUP BY ALL),
figures AS (
  SELECT area_id, {KPI_AGGREGATES} FROM area_stations JOIN gold USING (location_id)
  WHERE utc_timestamp >= {RUN_TIME} - INTERVAL 7 DAY GROUP BY ALL
)
SELECT area_id, coalesce(n, 0) AS station_count,
  coalesce(total_measurements, 0) AS total_measurements,
  coalesce(unique_sensors, 0) AS unique_sensors, mean_measurement
FROM search_areas LEFT JOIN sizes USING (area_id) LEFT JOIN figures USING (area_id)
"""

AREA_DAILY_ROLLUP = f"""
WITH {AREA_STATIONS}, {MEASURED}
SELECT area_id, pollutant, coalesce(reading_date::VARCHAR, 'all') AS period_label,
  count(*) AS readings, count(DISTINCT location_id) AS station_count,
  avg(measurement_value) AS mean_value, max(measurement_value) AS max_value
FROM area_stations JOIN measured USING (location_id)
GROUP BY area_id, pollutant, ROLLUP (reading_date)
"""

MAP_GRID_CELLS = f"""
WITH {MEASURED}
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
  floor(longitude * cells_per_degree)::INT AS cell_x, pollutant, count(*) AS readings,
  count(DISTINCT sensor_id) AS sensor_count,
  avg(measurement_value) AS mean_value, max(measurement_value) AS max_value
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM measured WHERE {HAS_VALID_POSITION})
GROUP BY ALL
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {PM25}, hot AS (
  SELECT reading_date, floor(latitude * 32)::INT AS y, floor(longitude * 32)::INT AS x,
    count(*) AS readings, avg(measurement_value) AS level
  FROM pm25 WHERE {HAS_VALID_POSITION} GROUP BY ALL
  HAVING level > (SELECT daily_limit FROM pollutants WHERE pollutant = 'pm25')
), reach AS (
  SELECT reading_date, y, x, y AS to_y, x AS to_x FROM hot
  UNION
  SELECT r.reading_date, r.y, r.x, h.y, h.x FROM reach r JOIN hot h
    ON h.reading_date = r.reading_date AND abs(h.y - r.to_y) <= 1 AND abs(h.x - r.to_x) <= 1
), named AS (
  SELECT reading_date, y, x, min([to_y, to_x]) AS lowest FROM reach GROUP BY ALL
)
SELECT reading_date, lowest[1] AS cell_y, lowest[2] AS cell_x, count(*) AS cells,
  sum(readings)::BIGINT AS readings, max(level) AS peak_mean
FROM named JOIN hot USING (reading_date, y, x) GROUP BY ALL
"""

STATION_SITES = f"""
WITH RECURSIVE {_NEIGHBOUR_PAIRS_CTE}, reach AS (
  SELECT location_id, location_id AS reached FROM stations
  UNION
  SELECT location_id, location_b FROM reach JOIN neighbours ON location_a = reached
)
SELECT location_id, min(reached) AS site_id, count(*) AS site_size FROM reach GROUP BY ALL
"""

NEIGHBOUR_AGREEMENT = f"""
WITH {_NEIGHBOUR_PAIRS_CTE}, {STATION_LEVELS}
SELECT location_a, location_b, distance_m, count(*) AS shared_hours,
  {correlation("a.level", "b.level")} AS correlation, avg(abs(a.level - b.level)) AS mean_abs_diff
FROM neighbours
JOIN station_levels a ON a.location_id = location_a
JOIN station_levels b ON b.location_id = location_b AND b.hour_start = a.hour_start
WHERE location_a < location_b GROUP BY 1, 2, 3 HAVING shared_hours >= 24
"""
