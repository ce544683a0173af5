"""Live hourly aggregates, limit alerts and station sessions, computed from a stream of Gold rows.

A row is late if it reached Gold more than a day after it was measured. Lateness depends only on
the row itself, so the results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorlake.functions.times import (
    MICROS_PER_DAY,
    SECONDS_PER_DAY,
    MICROS_PER_HOUR,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_epoch_day,
    epoch_hour_to_day,
    to_epoch_hour,
    hour_start,
    to_epoch_period,
)
from sensorlake.operators.levels import (
    to_totals,
    mean_value,
    totals_aggregates,
    get_sensor_pollutants,
    filter_usable_readings,
    with_pollutant,
)
from sensorlake.sources.partitioned import WriteMode, read_parquet, write_partitioned
from sensorlake.streaming.runner import start
from sensorlake.streaming.stores import DailySummaries, IntervalTable

_HOURLY_SCHEMA = (
    "location_id bigint, pollutant string, hour_start timestamp, readings bigint, "
    "mean_value double, max_value double, day date"
)


def drop_late_rows(gold: DataFrame) -> DataFrame:
    """Keep the rows that reached Gold at most a day after they were measured."""
    return gold.filter(
        F.unix_micros("last_updated") - F.unix_micros("utc_timestamp") <= MICROS_PER_DAY
    )


def maintain_hourly_means(
    gold: DataFrame, sensors: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of aggregates per station, pollutant and hour, including incomplete hours."""
    summaries = DailySummaries(
        f"{folder}/summaries", ("location_id", "pollutant", "hour"), totals_aggregates
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_totals = with_pollutant(
            batch_df, get_sensor_pollutants(sensors), "location_id", "hour"
        )
        _, hourly_totals = summaries.add(
            new_totals.withColumn("day", epoch_hour_to_day("hour")), batch_id
        )
        hourly_stats = hourly_totals.select(
            "location_id",
            "pollutant",
            hour_start("hour").alias("hour_start"),
            "readings",
            mean_value().alias("mean_value"),
            "max_value",
            F.date_from_unix_date("day").alias("day"),
        )
        write_partitioned(
            hourly_stats, f"{folder}/table", ["day"], WriteMode.SAME_PARTITIONS
        )

    columns = ["location_id", "sensor_id", "hour", "measurement_value"]
    readings = filter_usable_readings(drop_late_rows(gold)).select(*columns)
    return start(
        readings.writeStream.foreachBatch(process_batch), f"{folder}/checkpoint", every
    )


def read_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`maintain_hourly_means`."""
    return read_parquet(
        spark, f"{folder}/table", StructType.fromDDL(_HOURLY_SCHEMA)
    ).drop("day")


def _get_alerts_table(folder: str) -> IntervalTable:
    return IntervalTable(f"{folder}/table", "sensor_id", "peak_mean", "double")


def maintain_limit_alerts(
    gold: DataFrame,
    sensors: DataFrame,
    pollutants: DataFrame,
    folder: str,
    every: str | None = None,
    min_hours: int = 3,
) -> StreamingQuery:
    """Maintain a table of alerts for sensors above their limit for at least ``min_hours`` in a row.

    A later reading can bring an hourly mean back under the limit, which splits or retracts an alert.
    Alerts are therefore recomputed for every day that a micro-batch can affect.
    """
    summaries = DailySummaries(
        f"{folder}/summaries", ("sensor_id", "hour"), totals_aggregates
    )
    limits = sensors.join(pollutants, "pollutant").select("sensor_id", "daily_limit")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_totals = to_totals(batch_df).withColumn("day", epoch_hour_to_day("hour"))
        days, hourly_totals = summaries.add(new_totals, batch_id, onwards=True)
        hour_micros = F.col("hour") * MICROS_PER_HOUR
        exceedances = (
            hourly_totals.join(limits, "sensor_id")
            .withColumns(
                {"start": hour_micros, "end": hour_micros, "peak_mean": mean_value()}
            )
            .filter(F.col("peak_mean") > F.col("daily_limit"))
        )
        _get_alerts_table(folder).update(
            exceedances, days, F.max, MICROS_PER_HOUR, (min_hours - 1) * MICROS_PER_HOUR
        )

    readings = filter_usable_readings(drop_late_rows(gold)).select(
        "sensor_id", "hour", "measurement_value"
    )
    return start(
        readings.writeStream.foreachBatch(process_batch), f"{folder}/checkpoint", every
    )


def read_limit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`maintain_limit_alerts`."""
    alerts = _get_alerts_table(folder).read(spark)
    return alerts.select(
        "sensor_id",
        F.col("start").alias("first_hour"),
        F.col("end").alias("last_hour"),
        (to_epoch_hour("end") - to_epoch_hour("start") + 1)
        .cast("int")
        .alias("hour_count"),
        "peak_mean",
    )


def _get_sessions_table(folder: str) -> IntervalTable:
    return IntervalTable(f"{folder}/table", "location_id", "readings", "bigint")


def _slot_merge_aggregates() -> list[Column]:
    return [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("readings").alias("readings"),
    ]


def maintain_station_sessions(
    gold: DataFrame,
    folder: str,
    every: str | None = None,
    max_silence_s: int = 3 * SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Maintain a table of the sessions in which each station was online, including open sessions.

    Readings in the same time slot of ``max_silence_s`` always share a session, so each micro-batch
    is pre-aggregated into slots, which may start, extend or merge sessions.
    """
    if not 0 < max_silence_s <= SECONDS_PER_DAY:
        raise ValueError("max_silence_s must be positive and at most a day")
    summaries = DailySummaries(
        f"{folder}/summaries", ("location_id", "slot"), _slot_merge_aggregates
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ts_micros = F.unix_micros("utc_timestamp")
        slot = to_epoch_period("utc_timestamp", max_silence_s)
        new_slots = batch_df.withColumns(
            {
                "day": to_epoch_day("utc_timestamp"),
                "slot": slot,
                "start": ts_micros,
                "end": ts_micros,
                "readings": F.lit(1),
            }
        )
        days, slots = summaries.add(new_slots, batch_id, onwards=True)
        _get_sessions_table(folder).update(
            slots.drop("slot"), days, F.sum, max_silence_s * MICROS_PER_SECOND
        )

    readings = drop_late_rows(gold).select("location_id", "utc_timestamp").dropna()
    return start(
        readings.writeStream.foreachBatch(process_batch), f"{folder}/checkpoint", every
    )


def read_station_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`maintain_station_sessions`."""
    sessions = (
        _get_sessions_table(folder)
        .read(spark)
        .select("location_id", "start", "end", "readings")
    )
    return sessions.withColumnsRenamed({"start": "session_start", "end": "session_end"})
