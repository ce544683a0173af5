"""Row-level transformations applied to readings between the source and Gold."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import (
    format_compact_utc,
    timestamp_literal,
    parse_instant,
    to_utc_date,
)
from sensorlake.functions.values import all_not_null, nulls_last_sort_keys
from sensorlake.operators.filters import with_columns_no_pushdown
from sensorlake.operators.ranking import first_per_key, top_per_key
from sensorlake.schemas import READING_KEY, SOURCE_READINGS

BATCH_PREFIX = "measurements_"

# Lookback window for history requests, and the maximum readings the source returns per station.
LOOKBACK_DAYS = 7
MAX_READINGS_PER_STATION = 1_000


def measurement_tiebreakers() -> list[Column | str]:
    """Return the final sort keys that make the choice between duplicate readings deterministic."""
    return nulls_last_sort_keys("measurement_value", "latitude", "longitude")


def latest_first_key(timestamp_col: str = "utc_timestamp") -> Column:
    """Return an ascending sort key that puts the latest timestamp first."""
    return -F.unix_micros(timestamp_col)


def flatten_readings(nested_df: DataFrame) -> DataFrame:
    """Flatten the nested source fields into the six Bronze columns, preserving any other columns."""
    extra_cols = [
        name for name in nested_df.columns if name not in {*SOURCE_READINGS.names}
    ]
    return nested_df.select(
        F.col("locations_id").alias("location_id"),
        F.col("sensors_id").alias("sensor_id"),
        F.col("value").alias("measurement_value"),
        F.col("datetime.utc").alias("utc_timestamp"),
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
        *extra_cols,
    )


def add_batch_id(
    readings: DataFrame, run_ts: datetime | Column, prefix: str = BATCH_PREFIX
) -> DataFrame:
    """Add ``batch_id``, which encodes the run timestamp to the second and sorts in ingestion order."""
    run_ts_col = timestamp_literal(run_ts) if isinstance(run_ts, datetime) else run_ts
    return readings.withColumn(
        "batch_id", F.concat(F.lit(prefix), format_compact_utc(run_ts_col))
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union a small number of batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def parse_timestamp(readings: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``timestamp_casted``. Unparseable values become null, or fail the job if ``strict``."""
    parsed = parse_instant("utc_timestamp")
    if strict:
        error_message = F.concat_ws(
            " ", F.lit("unreadable reading time:"), "utc_timestamp"
        )
        parsed = F.coalesce(parsed, F.raise_error(error_message))
    return with_columns_no_pushdown(readings, timestamp_casted=parsed)


def add_ingest_date(readings: DataFrame) -> DataFrame:
    """Add ``ingest_date``, the UTC date of the event time rather than the arrival time."""
    return readings.withColumn("ingest_date", to_utc_date("timestamp_casted"))


def transform_to_silver(bronze: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add the parsed timestamp and ``ingest_date`` to Bronze rows, dropping unparseable ones."""
    parsed_df = parse_timestamp(bronze, strict=strict).filter(
        all_not_null("timestamp_casted")
    )
    return add_ingest_date(parsed_df)


def conform_to_gold(silver: DataFrame) -> DataFrame:
    """Conform Silver rows to Gold by replacing ``utc_timestamp`` with its parsed value."""
    return silver.withColumn("utc_timestamp", F.col("timestamp_casted")).drop(
        "timestamp_casted"
    )


def parse_bronze_readings(bronze: DataFrame) -> DataFrame:
    """Parse ``utc_timestamp`` in Bronze rows, dropping the rows where parsing fails."""
    return conform_to_gold(transform_to_silver(bronze)).drop("ingest_date")


def add_audit_timestamp(
    readings: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    """Add ``last_updated``, set to ``run_ts`` or, by default, the current timestamp."""
    audit_ts = F.current_timestamp() if run_ts is None else timestamp_literal(run_ts)
    return readings.withColumn("last_updated", audit_ts)


def dedupe_readings(
    readings: DataFrame,
    first_by: Sequence[str] = ("batch_id",),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by station, sensor and timestamp, keeping the lowest ``first_by``, then the lowest value."""
    return first_per_key(
        readings, READING_KEY, [*first_by, *measurement_tiebreakers()], count_as
    )


def latest_per_sensor(readings: DataFrame, first_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per station and sensor, breaking ties as in :func:`dedupe_readings`."""
    order_by = [latest_first_key(), *first_by, *measurement_tiebreakers()]
    return first_per_key(
        readings.filter(all_not_null(*READING_KEY)), READING_KEY[:2], order_by
    )


def filter_lookback_window(
    readings: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep readings from ``days`` before ``as_of`` onwards, including future-dated ones."""
    return readings.filter(
        F.col("utc_timestamp") >= timestamp_literal(as_of - timedelta(days=days))
    )


def cap_per_station(
    readings: DataFrame, cap: int = MAX_READINGS_PER_STATION
) -> DataFrame:
    """Keep the latest ``cap`` readings per station, breaking ties by lowest sensor id."""
    order_by = [F.desc("utc_timestamp"), "sensor_id"]
    return top_per_key(readings, ["location_id"], order_by, cap).drop("seq_no")


def filter_by_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep the rows whose ``location_id`` is in ``stations``."""
    return readings.join(stations.select("location_id"), "location_id", "left_semi")


def find_new_readings(
    source: DataFrame, gold: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return ``source`` rows whose key is not in ``gold``, including duplicates. Null keys never match.

    Gold's keys are deduplicated so that duplicates of one reading cannot skew a task. Timestamps
    are then compared as epoch microseconds, which forces a separate shuffle: adaptive query execution
    can split a skewed source key only if both sides of the join come directly from a shuffle.
    """
    gold_keys = gold.select(*READING_KEY).distinct()
    gold_keys = gold_keys.select(
        "location_id", "sensor_id", F.unix_micros("utc_timestamp").alias("_at")
    )
    return (
        source.withColumn("_at", F.unix_micros(timestamp_col))
        .join(gold_keys, gold_keys.columns, "left_anti")
        .select(*source.columns)
    )
