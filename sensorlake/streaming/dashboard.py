"""Streaming queries that maintain the dashboard's live tables.

Each query keeps one row per sensor in Spark's state store. A micro-batch emits only the sensors it
updates, so its cost does not grow with the number of inactive sensors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.values import all_not_null, nan_to_null
from sensorlake.operators.readings import (
    union_batches,
    latest_per_sensor,
    parse_bronze_readings,
)
from sensorlake.session import with_stateful_tuning
from sensorlake.streaming.runner import start
from sensorlake.streaming.stores import KeyedTable, SnapshotTable

_TOTALS_SCHEMA = "rows bigint, valued_rows bigint, sensors bigint, value_sum double, newest timestamp"
_LATEST_SCHEMA = (
    "location_id bigint, sensor_id bigint, measurement_value double, utc_timestamp timestamp, "
    "latitude double, longitude double, batch_id string"
)


def maintain_kpis(
    gold: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that adds each micro-batch of Gold rows to the running KPI totals."""
    totals_table = SnapshotTable(f"{folder}/table", _TOTALS_SCHEMA)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals_df = totals_table.read(batch_df.sparkSession, before=batch_id)
        totals_table.publish(
            _merge_totals(union_batches(previous_totals_df, batch_df)), batch_id
        )

    value = nan_to_null("measurement_value")
    readings_df = gold.select(
        F.lit(1).alias("rows"),
        value.isNotNull().cast("int").alias("valued_rows"),
        value.alias("value_sum"),
        F.col("utc_timestamp").alias("newest"),
    )
    partial_totals_df = union_batches(
        readings_df, _find_new_sensors(gold).select(F.lit(1).alias("sensors"))
    )
    with with_stateful_tuning(gold.sparkSession):
        writer = partial_totals_df.writeStream.outputMode("update").foreachBatch(
            update_totals
        )
        return start(writer, f"{folder}/checkpoint", every)


def read_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI row last published by :func:`maintain_kpis`, or the KPIs for empty input if there is none."""
    return _merge_totals(
        SnapshotTable(f"{folder}/table", _TOTALS_SCHEMA).read(spark)
    ).select(
        F.col("rows").alias("total_measurements"),
        F.col("sensors").alias("unique_sensors"),
        F.try_divide("value_sum", "valued_rows").alias("mean_measurement"),
        F.col("newest").alias("newest_reading"),
    )


def maintain_latest_readings(
    bronze: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest reading for each sensor.

    Late data never overwrites a newer reading, and inactive sensors are never evicted.
    """
    latest_df = latest_per_sensor(parse_bronze_readings(bronze), first_by=["batch_id"])
    writer = latest_df.writeStream.outputMode("update").foreachBatch(
        _get_latest_table(folder).upsert
    )
    with with_stateful_tuning(bronze.sparkSession):
        return start(writer, f"{folder}/checkpoint", every)


def read_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`maintain_latest_readings`."""
    return _get_latest_table(folder).read(spark)


def _find_new_sensors(gold: DataFrame) -> DataFrame:
    """Return the sensors not seen in any earlier micro-batch.

    In a stream, ``current_timestamp`` is the micro-batch timestamp and stays the same on replay. Unlike
    ``dropDuplicates``, an aggregation combines a high-volume sensor's rows before the shuffle.
    """
    return (
        gold.filter(all_not_null("sensor_id"))
        .withColumn("seen", F.current_timestamp())
        .groupBy("sensor_id")
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
        .filter(F.col("first_seen") == F.col("last_seen"))
    )


def _merge_totals(partial_totals_df: DataFrame) -> DataFrame:
    count_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows", "valued_rows", "sensors")
    )
    return partial_totals_df.agg(
        *count_exprs,
        F.sum("value_sum").alias("value_sum"),
        F.max("newest").alias("newest"),
    )


def _get_latest_table(folder: str) -> KeyedTable:
    return KeyedTable(f"{folder}/table", _LATEST_SCHEMA, ("location_id", "sensor_id"))
