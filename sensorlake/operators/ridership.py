"""Hourly boarding aggregates per stop and per station catchment area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import to_epoch_hour
from sensorlake.functions.values import all_not_null
from sensorlake.operators.spatial import sum_hourly_within_radius
from sensorlake.schemas import POSITION_COLUMNS

# Maximum distance at which a stop's passengers are assumed to affect a station's readings.
CATCHMENT_RADIUS_M = 1_000


def compute_hourly_boardings(counts: DataFrame) -> DataFrame:
    """Return ``boardings`` per stop and ``hour``. Counts are cumulative, so the maximum is final."""
    return (
        counts.filter(all_not_null("hour_start") & (F.col("boardings") >= 0))
        .groupBy("stop_id", to_epoch_hour("hour_start").alias("hour"))
        .agg(F.max("boardings").alias("boardings"))
    )


def compute_station_loads(
    counts: DataFrame,
    stops: DataFrame,
    stations: DataFrame,
    radius_m: float = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """Return ``load``, the total boardings at stops within ``radius_m``, per station and ``hour``."""
    return (
        sum_hourly_within_radius(
            stations, stops, compute_hourly_boardings(counts), "stop_id", radius_m
        )
        .join(stations, POSITION_COLUMNS)
        .select("location_id", "hour", F.col("boardings").alias("load"))
    )
