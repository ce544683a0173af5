"""Shared SQL fragments for the DuckDB reference queries used in tests.

Each CTE constant is a self-contained ``name AS (...)`` for a ``WITH`` clause. The SQL favours
clarity over performance and returns timestamps as timezone-naive UTC.
"""

RUN_TIME = "TIMESTAMP '2024-03-07 00:00:00'"
KEY_COLUMNS = "location_id, sensor_id, utc_timestamp"
FLAT_COLUMNS = (
    "location_id, sensor_id, measurement_value, utc_timestamp, latitude, longitude"
)
MEASUREMENT_TIEBREAKERS = (
    "measurement_value NULLS LAST, latitude NULLS LAST, longitude NULLS LAST"
)
HAS_KEY = (
    "location_id IS NOT NULL AND sensor_id IS NOT NULL AND utc_timestamp IS NOT NULL"
)
# DuckDB may optimise away a plain range check using Parquet statistics, which exclude NaN.
HAS_VALID_POSITION = (
    "isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"
)
NEWEST_FIRST = f"""utc_timestamp DESC NULLS LAST, location_id NULLS LAST, sensor_id NULLS LAST,
  {MEASUREMENT_TIEBREAKERS}, ingest_date NULLS LAST, last_updated"""
MEAN_MEASUREMENT = "avg(measurement_value) FILTER (NOT isnan(measurement_value))"
KPI_AGGREGATES = f"""count(*) AS total_measurements, count(DISTINCT sensor_id) AS unique_sensors,
  {MEAN_MEASUREMENT} AS mean_measurement"""


def to_utc(column: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({column}))"


def parse_instant(column: str) -> str:
    """Return SQL that parses a timestamp string as naive UTC, yielding null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    timestamp_pattern = rf"\d{{4}}-\d\d-\d\d([T ]{time_pattern}(Z|[+-]\d\d:[0-5]\d)?)?"
    utc_offset = rf"regexp_extract({column}, '[+-]\d\d:\d\d$')"
    return rf"""CASE WHEN regexp_full_match({column}, '{timestamp_pattern}') AND {column} NOT LIKE '0000%' THEN
      try_cast(regexp_replace({column}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
      - to_minutes(coalesce(
          60 * try_cast({utc_offset}[1:3] AS INT) + try_cast({utc_offset}[1] || {utc_offset}[5:6] AS INT), 0))
    END"""


def distance(left: str, right: str) -> str:
    """Return SQL for the haversine distance in metres between the positions in tables ``left`` and ``right``."""
    return f"""2 * 6371008.8 * asin(least(1, sqrt(
      pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
      + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def filter_valid_positions(table: str) -> str:
    """Return a subquery for the rows of ``table`` with valid coordinates."""
    return f"(SELECT * FROM {table} WHERE {HAS_VALID_POSITION})"


def stop_stations(radius_m: int) -> str:
    """Build the ``stop_stations`` CTE, which joins each stop to every station within ``radius_m``."""
    return f"""stop_stations AS (
  SELECT stop_id, location_id, {distance("t", "s")} AS distance_m
  FROM {filter_valid_positions("transit_stops")} t JOIN {filter_valid_positions("stations")} s ON {distance("t", "s")} <= {radius_m}
)"""


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, yielding null if either column is constant."""
    return (
        f"CASE WHEN {has_variation(x)} AND {has_variation(y)} THEN corr({x}, {y}) END"
    )


def has_variation(column: str) -> str:
    """Return SQL that checks whether a non-negative column varies by more than rounding error."""
    return f"max({column}) - min({column}) > 1e-12 * max({column})"


GOLD = f"""gold AS (
  SELECT * REPLACE ({to_utc("utc_timestamp")} AS utc_timestamp, {to_utc("last_updated")} AS last_updated)
  FROM gold_readings
)"""

USABLE = f"""usable AS (
  WITH {GOLD}
  SELECT *, date_trunc('hour', utc_timestamp) AS hour_start, utc_timestamp::DATE AS reading_date
  FROM gold WHERE {HAS_KEY} AND isfinite(measurement_value) AND measurement_value >= 0
)"""

MEASURED = f"""measured AS (
  WITH {USABLE}
  SELECT usable.*, pollutant FROM usable JOIN sensors USING (sensor_id) WHERE pollutant IS NOT NULL
)"""

PM25 = f"pm25 AS (WITH {MEASURED} SELECT * FROM measured WHERE pollutant = 'pm25')"

STATION_LEVELS = f"""station_levels AS (
  WITH {PM25}
  SELECT location_id, hour_start, avg(measurement_value) AS level FROM pm25 GROUP BY ALL
)"""

PARSED = f"""parsed AS (
  SELECT *, {parse_instant("utc_timestamp")} AS timestamp_casted FROM bronze_readings
)"""

SILVER = f"""silver AS (
  WITH {PARSED}
  SELECT *, timestamp_casted::DATE AS ingest_date FROM parsed WHERE timestamp_casted IS NOT NULL
)"""

TIMED = f"""timed AS (
  WITH {SILVER}
  SELECT location_id, sensor_id, measurement_value, timestamp_casted AS utc_timestamp,
    latitude, longitude, batch_id
  FROM silver
)"""

FIRST_LANDED = f"""first_landed AS (
  WITH {TIMED}
  SELECT *, count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS copies FROM timed
  QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, {MEASUREMENT_TIEBREAKERS}) = 1
)"""

FEED = """feed AS (
  SELECT locations_id AS location_id, sensors_id AS sensor_id, "value" AS measurement_value,
    "datetime".utc AS utc_timestamp,
    coordinates.latitude AS latitude, coordinates.longitude AS longitude,
    locations_id IS NOT NULL AND sensors_id IS NOT NULL AND "value" IS NOT NULL
      AND "datetime"."local" IS NOT NULL
      AND (coordinates IS NULL
           OR (coordinates.latitude IS NOT NULL AND coordinates.longitude IS NOT NULL)) AS is_valid
  FROM source_readings
)"""

NEAR_CENTRE = f"""near_centre AS (
  SELECT location_id, s.latitude, s.longitude, {distance("c", "s")} AS distance_m
  FROM (SELECT -22.9068::DOUBLE AS latitude, -43.1729::DOUBLE AS longitude) c
  JOIN {filter_valid_positions("stations")} s ON {distance("c", "s")} <= 25000
)"""

AREA_STATIONS = f"""area_stations AS (
  SELECT area_id, location_id, {distance("a", "s")} AS distance_m
  FROM {filter_valid_positions("search_areas")} a JOIN {filter_valid_positions("stations")} s ON {distance("a", "s")} <= radius_m
)"""

BOARDINGS = f"""boardings AS (
  SELECT stop_id, date_trunc('hour', {to_utc("hour_start")}) AS hour_start, max(boardings) AS boardings
  FROM transit_counts WHERE boardings >= 0 AND hour_start IS NOT NULL GROUP BY 1, 2
)"""

LOADS = f"""loads AS (
  WITH {BOARDINGS}, {stop_stations(1000)}
  SELECT location_id, hour_start, sum(boardings)::DOUBLE AS riders
  FROM boardings JOIN stop_stations USING (stop_id) GROUP BY ALL
)"""

RESPONSES = f"""responses AS (
  SELECT response_id, {to_utc("run_ts")} AS run_ts, location_id AS asked_id,
    'measurements_' || strftime({to_utc("run_ts")}, '%Y%m%d_%H%M%S') AS batch_id,
    coalesce(http_status >= 400, true) AS failed,
    CASE WHEN http_status < 400 AND json_valid(body) THEN
      CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]') END
    END AS results
  FROM station_responses
)"""

ITEMS = f"""items AS (
  WITH {RESPONSES}
  SELECT * EXCLUDE (results), (generate_subscripts(results, 1) - 1)::INT AS item_index,
    unnest(results) AS item
  FROM responses
)"""

_NUMBER_PATTERN = r"(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*"


def _coerce_string(path: str) -> str:
    return f"CASE WHEN json_type(item, '{path}') = 'VARCHAR' THEN item ->> '{path}' END"


def _coerce_number(path: str, sql_type: str = "DOUBLE") -> str:
    return f"""CASE
      WHEN json_type(item, '{path}') = 'BOOLEAN' THEN ((item ->> '{path}') = 'true')::INT::{sql_type}
      WHEN regexp_full_match(item ->> '{path}', '{_NUMBER_PATTERN}')
        THEN try_cast(item ->> '{path}' AS {sql_type})
    END"""


def _coerce_integer(path: str) -> str:
    decimal_expr = _coerce_number(path, "DECIMAL(38, 18)")
    return (
        f"CASE WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS BIGINT) END"
    )


def build_converted_cte(*sensor_keys: str, items: str = ITEMS) -> str:
    """Build the ``converted`` CTE of typed item fields, reading the sensor ID from the first key present."""
    cases = " ".join(
        f"WHEN json_exists(item, '$.{key}') THEN {_coerce_integer(f'$.{key}')}"
        for key in sensor_keys
    )
    return f"""converted AS (
  WITH {items}
  SELECT *, {_coerce_integer("$.locationsId")} AS location_id, CASE {cases} END AS sensor_id,
    {_coerce_number("$.value")} AS measurement_value, {_coerce_string("$.datetime.utc")} AS utc_timestamp,
    {_coerce_number("$.coordinates.latitude")} AS latitude,
    {_coerce_number("$.coordinates.longitude")} AS longitude,
    {HAS_KEY} AND measurement_value IS NOT NULL AND {_coerce_string("$.datetime.local")} IS NOT NULL
      AND (coalesce(json_type(item, '$.coordinates'), 'NULL') = 'NULL'
           OR (latitude IS NOT NULL AND longitude IS NOT NULL)) AS is_valid
  FROM items
)"""


CONVERTED = build_converted_cte("sensorsId")

VALID_ITEMS = (
    f"valid_items AS (WITH {CONVERTED} SELECT * FROM converted WHERE is_valid)"
)

UPLOADED = """uploaded AS (
  WITH records AS (
    SELECT file_path,
      unnest(CASE WHEN json_valid(content) THEN json_extract(content, '$[*]') END) AS r
    FROM landing_files WHERE file_path LIKE '%.json'
  )
  SELECT (r ->> 'location_id')::BIGINT AS location_id, (r ->> 'sensor_id')::BIGINT AS sensor_id,
    (r ->> 'measurement_value')::DOUBLE AS measurement_value,
    r ->> 'utc_timestamp' AS utc_timestamp,
    (r ->> 'latitude')::DOUBLE AS latitude, (r ->> 'longitude')::DOUBLE AS longitude,
    regexp_extract(file_path, '([^/]*)[.]json$', 1) AS batch_id
  FROM records
)"""
