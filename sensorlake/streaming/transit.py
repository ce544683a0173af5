"""A live table that joins the transit boardings and PM2.5 streams by location and hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorlake.functions.times import epoch_hour_to_day, hour_start
from sensorlake.functions.values import all_not_null
from sensorlake.operators.levels import (
    mean_value,
    totals_aggregates,
    aggregate_pm25_totals,
    filter_usable_readings,
)
from sensorlake.operators.readings import union_batches
from sensorlake.operators.ridership import CATCHMENT_RADIUS_M, compute_hourly_boardings
from sensorlake.operators.spatial import join_within_radius
from sensorlake.sources.partitioned import WriteMode, read_parquet, write_partitioned
from sensorlake.sources.scratch import materialize
from sensorlake.streaming.runner import start
from sensorlake.streaming.stores import DailySummaries

_JOINED_SCHEMA = (
    "stop_id bigint, location_id bigint, hour_start timestamp, boardings int, readings bigint, "
    "pm25_mean double, day date"
)


def _hourly_merge_aggregates() -> list[Column]:
    return [F.max("boardings").alias("boardings"), *totals_aggregates()]


def maintain_transit_join(
    counts: DataFrame,
    gold: DataFrame,
    stops: DataFrame,
    stations: DataFrame,
    sensors: DataFrame,
    folder: str,
    every: str | None = None,
    radius_m: float = CATCHMENT_RADIUS_M,
) -> StreamingQuery:
    """Maintain one row per stop, station within ``radius_m`` and hour in which both have data.

    Either side may arrive first or be revised at any time, so a stream-stream join would have to
    keep every raw row in state indefinitely. Instead, both streams are aggregated per hour under
    one checkpoint, and the join is recomputed for the days that each micro-batch affects.
    """
    summaries = DailySummaries(
        f"{folder}/summaries",
        ("stop_id", "location_id", "hour"),
        _hourly_merge_aggregates,
    )
    stop_station_pairs = join_within_radius(stops, stations, radius_m).select(
        "stop_id", "location_id"
    )
    stop_station_pairs = materialize(stop_station_pairs, "stop-stations")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_pm25_totals = aggregate_pm25_totals(
            batch_df, sensors, "location_id", "hour"
        )
        new_totals = union_batches(compute_hourly_boardings(batch_df), new_pm25_totals)
        _, hourly_totals = summaries.add(
            new_totals.withColumn("day", epoch_hour_to_day("hour")), batch_id
        )
        boardings = hourly_totals.filter(all_not_null("stop_id")).select(
            "stop_id", "hour", "boardings"
        )
        pm25_totals = hourly_totals.filter(all_not_null("location_id")).drop(
            "stop_id", "boardings"
        )
        joined_df = (
            boardings.join(stop_station_pairs, "stop_id")
            .join(pm25_totals, ["location_id", "hour"])
            .select(
                "stop_id",
                "location_id",
                hour_start("hour").alias("hour_start"),
                "boardings",
                "readings",
                mean_value().alias("pm25_mean"),
                F.date_from_unix_date("day").alias("day"),
            )
        )
        write_partitioned(
            joined_df, f"{folder}/table", ["day"], WriteMode.SAME_PARTITIONS
        )

    combined_stream = union_batches(
        counts.select("stop_id", "hour_start", "boardings"),
        filter_usable_readings(gold).select(
            "location_id", "sensor_id", "hour", "measurement_value"
        ),
    )
    return start(
        combined_stream.writeStream.foreachBatch(process_batch),
        f"{folder}/checkpoint",
        every,
    )


def read_transit_join(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`maintain_transit_join`."""
    return read_parquet(
        spark, f"{folder}/table", StructType.fromDDL(_JOINED_SCHEMA)
    ).drop("day")
