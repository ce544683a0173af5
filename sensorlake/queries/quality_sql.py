"""DuckDB reference queries for the data quality checks."""

from sensorlake.queries.common_sql import (
    CONVERTED,
    FLAT_COLUMNS,
    GOLD,
    HAS_KEY,
    HAS_VALID_POSITION,
    ITEMS,
    KEY_COLUMNS,
    PARSED,
    RESPONSES,
    TIMED,
    VALID_ITEMS,
    distance,
    parse_instant,
    filter_valid_positions,
)

_COLUMNS_IF_VALID = ", ".join(
    f"if(is_valid, {name}, NULL) AS {name}" for name in FLAT_COLUMNS.split(", ")
)

ITEM_VALIDATION_RESULTS = f"""
WITH {CONVERTED} SELECT response_id, item_index, is_valid, {_COLUMNS_IF_VALID} FROM converted
"""

RUN_HEALTH = f"""
WITH {RESPONSES}, {CONVERTED},
passed AS (SELECT response_id, count(*) AS valid FROM converted WHERE is_valid GROUP BY ALL)
SELECT run_ts, count(*) AS responses, count(*) FILTER (failed) AS failed,
  count(*) FILTER (NOT failed AND results IS NULL) AS malformed,
  coalesce(sum(len(results)), 0)::BIGINT AS item_count,
  coalesce(sum(valid), 0)::BIGINT AS valid_items,
  count(DISTINCT asked_id) - count(DISTINCT asked_id) FILTER (valid > 0) AS silent_stations
FROM responses LEFT JOIN passed USING (response_id) GROUP BY run_ts
"""

POLLING_YIELD = f"""
WITH {RESPONSES}, {VALID_ITEMS}, sent AS (
  SELECT asked_id, run_ts, {parse_instant("utc_timestamp")} AS measured_at,
    row_number() OVER (
      PARTITION BY asked_id, location_id, sensor_id, measured_at ORDER BY run_ts) = 1 AS is_new
  FROM valid_items WHERE measured_at IS NOT NULL
), polls AS (SELECT asked_id, count(DISTINCT run_ts) AS runs FROM responses GROUP BY ALL)
SELECT asked_id AS location_id, runs, count(DISTINCT run_ts) FILTER (is_new) AS useful_runs,
  count(measured_at) AS readings, count(*) FILTER (is_new) AS distinct_readings,
  max(measured_at) AS newest_reading
FROM polls LEFT JOIN sent USING (asked_id) GROUP BY asked_id, runs
"""

FILE_AUDIT = f"""
WITH files AS (
  SELECT *, CASE WHEN file_path LIKE '%.json' AND json_valid(content) THEN
    CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END END AS found
  FROM landing_files
), times AS (
  SELECT file_path, r ->> 'utc_timestamp' AS spelled
  FROM (SELECT file_path, unnest(found) AS r FROM files)
), unreadable AS (
  SELECT file_path, count(*) AS n FROM times WHERE ({parse_instant("spelled")}) IS NULL GROUP BY ALL
)
SELECT file_path,
  CASE WHEN file_path NOT LIKE '%.json' THEN 'unfinished'
       WHEN content = '' OR len(found) = 0 THEN 'empty'
       WHEN found IS NULL THEN 'malformed' ELSE 'loaded' END AS status,
  strlen(content)::INT AS content_bytes, coalesce(len(found), 0)::INT AS records,
  coalesce(n, 0)::INT AS unreadable_times
FROM files LEFT JOIN unreadable USING (file_path)
"""

SCHEMA_DRIFT = f"""
WITH {ITEMS}, outer_keys AS (
  SELECT response_id, item_index, run_ts, unnest(json_keys(item)) AS key_path,
    unnest(json_extract(item, '$.*')) AS node
  FROM items WHERE json_type(item) = 'OBJECT'
), paths AS (
  FROM outer_keys UNION ALL
  SELECT response_id, item_index, run_ts, key_path || '.' || unnest(json_keys(node)),
    unnest(json_extract(node, '$.*'))
  FROM outer_keys WHERE json_type(node) = 'OBJECT'
), typed AS (
  SELECT DISTINCT response_id, item_index, run_ts, key_path,
    CASE WHEN coalesce(json_type(node), 'NULL') = 'NULL' THEN 'null'
         WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(json_type(node))
         WHEN json_type(node) = 'VARCHAR' AND (node ->> '$') <> 'NaN' THEN 'string'
         ELSE 'number' END AS json_type
  FROM paths
)
SELECT run_ts::DATE AS run_date, key_path, json_type, count(*) AS item_count,
  min(min(run_ts)) OVER (PARTITION BY key_path, json_type) AS first_seen
FROM typed GROUP BY 1, 2, 3
"""

BATCH_NOVELTY = f"""
WITH {PARSED}, ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY location_id, sensor_id, timestamp_casted ORDER BY batch_id) AS sighting
  FROM parsed
)
SELECT batch_id, count(*) AS landed_rows,
  count(*) FILTER (timestamp_casted IS NULL) AS unreadable_rows,
  count(timestamp_casted) FILTER (sighting = 1) AS new_keys,
  count(timestamp_casted) FILTER (sighting > 1) AS repeated_rows
FROM ranked GROUP BY ALL
"""

CONFLICTING_READINGS = f"""
WITH {TIMED}
SELECT {KEY_COLUMNS}, count(*) AS copies, count(DISTINCT measurement_value) AS distinct_values,
  min(batch_id) AS first_batch, max(batch_id) AS last_batch,
  first(measurement_value ORDER BY batch_id, measurement_value) AS first_value,
  first(measurement_value ORDER BY batch_id DESC, measurement_value) AS last_value
FROM timed WHERE measurement_value IS NOT NULL GROUP BY ALL HAVING distinct_values > 1
"""

LAYER_RECONCILIATION = f"""
WITH {TIMED}, {GOLD},
b AS (SELECT {KEY_COLUMNS}, count(*) AS n FROM timed GROUP BY ALL),
g AS (SELECT {KEY_COLUMNS}, count(*) AS n FROM gold WHERE {HAS_KEY} GROUP BY ALL),
unmatched AS (
  SELECT DISTINCT {KEY_COLUMNS}, true AS changed FROM (
    SELECT {KEY_COLUMNS}, measurement_value FROM timed EXCEPT SELECT {KEY_COLUMNS}, measurement_value FROM gold)
)
SELECT utc_timestamp::DATE AS reading_date,
  coalesce(sum(b.n), 0)::BIGINT AS bronze_rows, coalesce(sum(g.n), 0)::BIGINT AS gold_rows,
  count(*) FILTER (b.n > 0 AND g.n > 0) AS shared_keys,
  count(*) FILTER (g.n IS NULL) AS bronze_only_keys,
  count(*) FILTER (b.n IS NULL) AS gold_only_keys,
  count(*) FILTER (changed AND g.n > 0) AS changed_keys
FROM b FULL JOIN g USING ({KEY_COLUMNS}) LEFT JOIN unmatched USING ({KEY_COLUMNS}) GROUP BY 1
"""

ARRIVAL_LATENESS = f"""
WITH {GOLD}, delays AS (
  SELECT last_updated::DATE AS load_date,
    epoch_us(last_updated) - epoch_us(utc_timestamp) AS micros,
    micros // 1000000 - (micros % 1000000 < 0)::INT AS delay_s
  FROM gold WHERE utc_timestamp IS NOT NULL
), ranked AS (
  SELECT *, 100 * row_number() OVER (PARTITION BY load_date ORDER BY delay_s) AS reached,
    count(*) OVER (PARTITION BY load_date) AS n
  FROM delays
)
SELECT load_date, count(*) AS readings, count(*) FILTER (delay_s > 86400) AS late_readings,
  min(delay_s) FILTER (reached >= 50 * n) AS median_delay_s,
  min(delay_s) FILTER (reached >= 95 * n) AS p95_delay_s, max(delay_s) AS max_delay_s
FROM ranked GROUP BY ALL
"""

CATALOG_AUDIT = """
WITH seen AS (
  SELECT location_id, sensor_id, count(*) AS readings FROM gold_readings
  WHERE location_id IS NOT NULL AND sensor_id IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT location_id, sensor_id, coalesce(readings, 0) AS readings
  FROM seen FULL JOIN sensors USING (location_id, sensor_id)
)
SELECT p.*,
  CASE WHEN p.location_id NOT IN (SELECT location_id FROM stations) THEN 'unknown_station'
       WHEN s.sensor_id IS NULL THEN 'unknown_sensor'
       WHEN s.location_id <> p.location_id THEN 'wrong_station'
       WHEN readings = 0 THEN 'silent' ELSE 'ok' END AS finding
FROM pairs p LEFT JOIN sensors s ON s.sensor_id = p.sensor_id
"""

POSITION_AUDIT = f"""
WITH {GOLD}, stays AS (
  SELECT location_id, sensor_id, latitude, longitude, count(*) AS readings,
    min(utc_timestamp) AS first_reading, max(utc_timestamp) AS last_reading,
    {HAS_VALID_POSITION} AS in_range,
    CASE WHEN abs(longitude) <= 90 AND abs(latitude) <= 180
      THEN struct_pack(latitude := longitude, longitude := latitude) END AS swapped
  FROM gold WHERE {HAS_KEY} AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY location_id, sensor_id, latitude, longitude
)
SELECT g.* EXCLUDE (in_range, swapped),
  CASE WHEN in_range THEN {distance("g", "s")} END AS distance_m,
  CASE WHEN swapped IS NOT NULL AND {distance("swapped", "s")} <= 250 THEN 'swapped'
       WHEN NOT in_range THEN 'out_of_range'
       WHEN g.latitude = 0 AND g.longitude = 0 THEN 'zero' ELSE 'moved' END AS finding
FROM stays g JOIN {filter_valid_positions("stations")} s USING (location_id)
WHERE coalesce(distance_m > 250, true)
"""
