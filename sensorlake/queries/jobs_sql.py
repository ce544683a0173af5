"""DuckDB reference queries for the expected output of the batch jobs."""

from sensorlake.queries.common_sql import (
    AREA_STATIONS,
    CONVERTED,
    FEED,
    KPI_AGGREGATES,
    FIRST_LANDED,
    FLAT_COLUMNS,
    GOLD,
    HAS_KEY,
    ITEMS,
    KEY_COLUMNS,
    MEASUREMENT_TIEBREAKERS,
    MEASURED,
    NEAR_CENTRE,
    NEWEST_FIRST,
    RESPONSES,
    RUN_TIME,
    SILVER,
    TIMED,
    UPLOADED,
    VALID_ITEMS,
    build_converted_cte,
    parse_instant,
)

_INSERT_COLUMNS = (
    f"{FLAT_COLUMNS}, utc_timestamp::DATE AS ingest_date, {RUN_TIME} AS last_updated"
)

EXTRACTED_RUNS = f"""
WITH {NEAR_CENTRE}, {RESPONSES}, {VALID_ITEMS},
chosen AS (SELECT location_id FROM near_centre ORDER BY distance_m, location_id LIMIT 5)
SELECT {FLAT_COLUMNS}, batch_id FROM valid_items
WHERE asked_id IN (FROM chosen)
  AND run_ts NOT IN (SELECT run_ts FROM responses WHERE failed AND asked_id IN (FROM chosen))
"""

EXTRACTED_FEED = f"""
WITH {AREA_STATIONS}, {FEED}, latest AS (
  SELECT * FROM (SELECT *, {parse_instant("utc_timestamp")} AS moment FROM feed)
  WHERE moment IS NOT NULL AND location_id IN (SELECT location_id FROM area_stations)
  QUALIFY row_number() OVER (
    PARTITION BY location_id, sensor_id
    ORDER BY moment DESC, is_valid DESC, {MEASUREMENT_TIEBREAKERS}, utc_timestamp) = 1
)
SELECT {FLAT_COLUMNS}, 'measurements_20240307_000000' AS batch_id FROM latest WHERE is_valid
"""

SILVER_FROM_FILES = f"""
WITH {UPLOADED}
SELECT *, {parse_instant("utc_timestamp")} AS timestamp_casted, timestamp_casted::DATE AS ingest_date
FROM uploaded WHERE timestamp_casted IS NOT NULL
"""

STAGING_DAILY_COUNTS = f"""
WITH {SILVER}
SELECT ingest_date, count(*) AS readings, count(DISTINCT batch_id) AS batch_count,
  count(DISTINCT sensor_id) AS sensor_count,
  min(timestamp_casted) AS first_reading, max(timestamp_casted) AS last_reading
FROM silver WHERE ingest_date >= DATE '2024-02-29' GROUP BY ALL
"""

SILVER_GROWTH = f"""
WITH {SILVER}
SELECT ingest_date, count(*) FILTER (batch_id < 'measurements_20240306') AS rows_before,
  count(*) AS rows_after, bool_or(batch_id >= 'measurements_20240306') AS touched
FROM silver GROUP BY ALL
"""

MERGE_INSERTS = f"""
WITH {GOLD}, {FIRST_LANDED}
SELECT {_INSERT_COLUMNS} FROM first_landed ANTI JOIN gold USING ({KEY_COLUMNS})
"""

MERGED_GOLD = f"WITH {GOLD} FROM gold UNION ALL ({MERGE_INSERTS})"

MERGED_GOLD_WITH_DUPLICATES = f"""
WITH {GOLD}, {TIMED}
FROM gold UNION ALL SELECT {_INSERT_COLUMNS} FROM timed ANTI JOIN gold USING ({KEY_COLUMNS})
"""

UPSERTED_GOLD = f"""
WITH {GOLD}, {TIMED}, winners AS (
  FROM timed QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id DESC, {MEASUREMENT_TIEBREAKERS}) = 1
), compared AS (
  SELECT gold.*, w.measurement_value AS offered,
    w.batch_id IS NOT NULL
      AND w.measurement_value IS DISTINCT FROM gold.measurement_value AS differs
  FROM gold LEFT JOIN winners w USING ({KEY_COLUMNS})
)
SELECT * EXCLUDE (offered, differs) REPLACE (
  if(differs, offered, measurement_value) AS measurement_value,
  if(differs, {RUN_TIME}, last_updated) AS last_updated)
FROM compared
UNION ALL SELECT {_INSERT_COLUMNS} FROM winners ANTI JOIN gold USING ({KEY_COLUMNS})
"""

BACKFILL_INSERTS = f"""
WITH {GOLD}, {FEED}, recent AS (
  FROM (SELECT * REPLACE ({parse_instant("utc_timestamp")} AS utc_timestamp) FROM feed WHERE is_valid)
  WHERE utc_timestamp >= {RUN_TIME} - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {MEASUREMENT_TIEBREAKERS}) = 1
), capped AS (
  FROM recent
  QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY utc_timestamp DESC, sensor_id) <= 1000
)
SELECT {_INSERT_COLUMNS} FROM capped ANTI JOIN gold USING ({KEY_COLUMNS})
"""

REPAIRED_GOLD = f"""
WITH {GOLD}
SELECT * REPLACE (utc_timestamp::DATE AS ingest_date) FROM gold WHERE {HAS_KEY}
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY last_updated, {MEASUREMENT_TIEBREAKERS}) = 1
"""

GOLD_FROM_RESPONSES = f"""
WITH {VALID_ITEMS}
SELECT {_INSERT_COLUMNS}
FROM (SELECT * REPLACE ({parse_instant("utc_timestamp")} AS utc_timestamp) FROM valid_items)
WHERE utc_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, {MEASUREMENT_TIEBREAKERS}) = 1
"""

STAGING_BY_STAGE = f"""
WITH {SILVER},
early AS (FROM silver WHERE batch_id < 'measurements_20240304'),
late AS (FROM silver WHERE batch_id >= 'measurements_20240304'),
seen AS (
  SELECT 'build' AS stage, * FROM early UNION ALL SELECT 'refresh', * FROM silver
  UNION ALL SELECT 'rebuild', * FROM late
  UNION ALL SELECT 'rebuild', * FROM early WHERE NOT EXISTS (FROM late)
)
SELECT stage, ingest_date, count(*) AS readings, count(DISTINCT batch_id) AS batch_count,
  max(timestamp_casted) AS last_reading
FROM seen GROUP BY ALL
"""

CHANGES_PER_LOAD = f"""
WITH {GOLD}, {TIMED}, loaded AS (
  SELECT *, utc_timestamp::DATE AS ingest_date,
    CASE WHEN batch_id < 'measurements_20240306' THEN 1
         WHEN batch_id < 'measurements_20240306_23' THEN 2 ELSE 3 END AS load_no
  FROM timed
), inserted AS (
  SELECT * FROM loaded ANTI JOIN gold USING ({KEY_COLUMNS})
  QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, {MEASUREMENT_TIEBREAKERS}) = 1
), gains AS (
  SELECT load_no, ingest_date, count(*) AS gained,
    avg(measurement_value) FILTER (isfinite(measurement_value)) AS mean_inserted
  FROM inserted GROUP BY ALL
)
SELECT load_no, ingest_date, silver_added, coalesce(gained, 0) AS gold_inserted,
  (coalesce(at_first, 0)
   + sum(coalesce(gained, 0)) OVER (PARTITION BY ingest_date ORDER BY load_no))::BIGINT AS gold_rows,
  mean_inserted
FROM (SELECT load_no, ingest_date, count(*) AS silver_added FROM loaded GROUP BY ALL)
LEFT JOIN gains USING (load_no, ingest_date)
LEFT JOIN (SELECT ingest_date, count(*) AS at_first FROM gold GROUP BY ALL) USING (ingest_date)
"""

RUN_LEDGER = f"""
WITH {GOLD}, {RESPONSES}, {CONVERTED}, dated AS (
  SELECT * REPLACE ({parse_instant("utc_timestamp")} AS utc_timestamp) FROM converted
), firsts AS (
  SELECT min(run_ts) AS run_ts FROM dated ANTI JOIN gold USING ({KEY_COLUMNS})
  WHERE is_valid AND utc_timestamp IS NOT NULL GROUP BY {KEY_COLUMNS}
)
SELECT run_ts, count(*) FILTER (is_valid) AS accepted, count(*) FILTER (NOT is_valid) AS rejected,
  count(*) FILTER (is_valid AND utc_timestamp IS NULL) AS unreadable,
  (SELECT count(*) FROM firsts WHERE firsts.run_ts = runs.run_ts) AS inserted
FROM (SELECT DISTINCT run_ts FROM responses) runs LEFT JOIN dated USING (run_ts) GROUP BY run_ts
"""

GOLD_AFTER_WITHDRAWAL = f"""
WITH {TIMED}, offers AS (SELECT *, min(batch_id) OVER (PARTITION BY {KEY_COLUMNS}) AS first_batch FROM timed)
SELECT {FLAT_COLUMNS}, utc_timestamp::DATE AS ingest_date,
  if(starts_with(first_batch, 'measurements_20240304'), TIMESTAMP '2024-03-08', {RUN_TIME}) AS last_updated
FROM offers WHERE NOT starts_with(batch_id, 'measurements_20240304')
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, {MEASUREMENT_TIEBREAKERS}) = 1
"""

WITHDRAWAL_CHANGES = f"""
WITH {FIRST_LANDED}
SELECT landed.* EXCLUDE (batch_id, copies), utc_timestamp::DATE AS ingest_date, {RUN_TIME} AS last_updated, batch_id,
  if(kept.last_updated IS NULL, 'delete', 'replace') AS action, kept.measurement_value AS new_measurement_value,
  kept.latitude AS new_latitude, kept.longitude AS new_longitude
FROM first_landed landed LEFT JOIN ({GOLD_AFTER_WITHDRAWAL}) kept USING ({KEY_COLUMNS})
WHERE starts_with(batch_id, 'measurements_20240304')
"""

GOLD_AFTER_REINSTATEMENT = f"""
WITH {TIMED}, offers AS (
  SELECT *, min(batch_id) OVER (PARTITION BY {KEY_COLUMNS}) AS first_batch,
    starts_with(batch_id, 'measurements_20240304') AS bad, starts_with(batch_id, 'measurements_20240303') AS mistaken
  FROM timed
), meanwhile AS (
  FROM offers WHERE NOT bad AND NOT mistaken
  QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, {MEASUREMENT_TIEBREAKERS}) = 1
), winners AS (
  FROM offers WHERE NOT bad QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, {MEASUREMENT_TIEBREAKERS}) = 1
), changed AS (
  SELECT {KEY_COLUMNS}, true AS reinstated FROM (SELECT {FLAT_COLUMNS} FROM winners EXCEPT SELECT {FLAT_COLUMNS} FROM meanwhile)
)
SELECT {FLAT_COLUMNS}, utc_timestamp::DATE AS ingest_date,
  CASE WHEN reinstated THEN TIMESTAMP '2024-03-09'
       WHEN regexp_matches(first_batch, '^measurements_2024030[34]') THEN TIMESTAMP '2024-03-08'
       ELSE {RUN_TIME} END AS last_updated
FROM winners LEFT JOIN changed USING ({KEY_COLUMNS})
"""

_REQUIRED_KEYS = "'datetime', 'value', 'sensorsId', 'locationsId'"
_RENAMED_ITEMS = f"""{ITEMS.replace("items", "sent", 1)}, members AS (
  SELECT run_ts, item AS original, unnest(list_distinct(json_keys(item))) AS other_key FROM sent
), items AS (
  SELECT run_ts, contract_key, other_key,
    json_merge_patch(original, json_object(contract_key, json_extract(original, '/' || other_key))) AS item
  FROM members, unnest([{_REQUIRED_KEYS}]) required(contract_key)
  WHERE NOT json_exists(original, '$.' || contract_key) AND other_key NOT IN ({_REQUIRED_KEYS}, 'coordinates')
)"""

RENAME_CANDIDATES = f"""
WITH {build_converted_cte("sensorsId", items=_RENAMED_ITEMS)}
SELECT contract_key, other_key, count(*) AS items, min(run_ts) AS first_run, max(run_ts) AS last_run,
  levenshtein(lower(contract_key), lower(other_key))::INT AS edit_distance
FROM converted WHERE is_valid GROUP BY 1, 2
"""

RECOVERED_READINGS = f"""
WITH {GOLD}, {build_converted_cte("sensorId", "sensorsid")}, recovered AS (
  SELECT * REPLACE ({parse_instant("utc_timestamp")} AS utc_timestamp) FROM converted
  WHERE is_valid AND NOT json_exists(item, '$.sensorsId')
)
SELECT {_INSERT_COLUMNS} FROM recovered ANTI JOIN gold USING ({KEY_COLUMNS}) WHERE utc_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY run_ts, {MEASUREMENT_TIEBREAKERS}) = 1
"""

LABELLED_KPIS = f"""
SELECT *, if(isfinite(mean_measurement), printf('%.2f µg/m³', mean_measurement), NULL) AS mean_label
FROM (SELECT {KPI_AGGREGATES} FROM gold_readings)
"""

NUMBERED_GOLD = f"""
WITH {GOLD}
SELECT row_number() OVER (ORDER BY {NEWEST_FIRST}) AS seq_no, * FROM gold
"""

DAILY_STATION_SUMMARY = f"""
WITH {MEASURED}
SELECT location_id, pollutant, reading_date, count(*) AS readings,
  count(DISTINCT hour_start)::INT AS hours_covered,
  min(measurement_value) AS min_value, max(measurement_value) AS max_value,
  avg(measurement_value) AS mean_value, mean_value > any_value(daily_limit) AS above_limit
FROM measured LEFT JOIN pollutants USING (pollutant) GROUP BY 1, 2, 3
"""
