"""DuckDB reference SQL for the dashboard queries."""

from sensorlake.queries.common_sql import (
    KPI_AGGREGATES,
    GOLD,
    HAS_KEY,
    MEASUREMENT_TIEBREAKERS,
    MEAN_MEASUREMENT,
    PM25,
)
from sensorlake.queries.jobs_sql import (
    GOLD_FROM_RESPONSES,
    LABELLED_KPIS,
    NUMBERED_GOLD,
)

KPIS_FROM_RESPONSES = f"SELECT {KPI_AGGREGATES} FROM ({GOLD_FROM_RESPONSES})"

ROW_COUNT = "SELECT count(*) AS total_measurements FROM gold_readings"

SENSOR_COUNT = "SELECT count(DISTINCT sensor_id) AS unique_sensors FROM gold_readings"

OVERALL_MEAN = f"SELECT {MEAN_MEASUREMENT} AS mean_measurement FROM gold_readings"

LABELLED_MEAN = f"SELECT mean_measurement, mean_label FROM ({LABELLED_KPIS})"

KPIS_PER_MERGE = f"""
WITH {GOLD}
SELECT merged_at, count(*) FILTER (last_updated = merged_at) AS inserted_rows, {KPI_AGGREGATES}
FROM (SELECT DISTINCT last_updated AS merged_at FROM gold) JOIN gold ON last_updated <= merged_at
GROUP BY merged_at
"""

LATEST_PER_SENSOR = f"""
WITH {GOLD}
SELECT * EXCLUDE (ingest_date) FROM gold WHERE {HAS_KEY}
QUALIFY row_number() OVER (
  PARTITION BY location_id, sensor_id ORDER BY utc_timestamp DESC, last_updated, {MEASUREMENT_TIEBREAKERS}) = 1
"""

LATEST_PM25_MEAN = f"""
WITH {PM25}, latest AS (
  FROM pm25 QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY utc_timestamp DESC, measurement_value) = 1
)
SELECT count(*) AS sensor_count, avg(measurement_value) AS mean_latest,
  min(utc_timestamp) AS oldest_reading, max(utc_timestamp) AS newest_reading
FROM latest
"""

MAP_POINTS = """
SELECT latitude, longitude, measurement_value FROM gold_readings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

SENSOR_SERIES = f"""
WITH {GOLD}
SELECT sensor_id, row_number() OVER (
    PARTITION BY sensor_id ORDER BY utc_timestamp DESC, measurement_value NULLS LAST) AS seq_no,
  utc_timestamp, measurement_value
FROM gold WHERE sensor_id IS NOT NULL AND utc_timestamp IS NOT NULL
"""

RECENT_READINGS = f"""
SELECT * REPLACE (seq_no::INT AS seq_no) FROM ({NUMBERED_GOLD}) WHERE seq_no <= 100
"""
