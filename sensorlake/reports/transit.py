"""Reports that relate pollution to public transport ridership.

Both sides are aggregated by hour or day before they are joined. Spatial joins run on the small
stop and station tables, never on the readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import (
    MICROS_PER_HOUR,
    to_epoch_hour,
    hour_start,
    to_utc_date,
)
from sensorlake.functions.values import all_not_null, safe_correlation
from sensorlake.operators.joins import join_lookups
from sensorlake.operators.levels import (
    PM25,
    mean_value,
    compute_pm25_levels,
    aggregate_pm25_totals,
    get_sensor_pollutants,
    aggregate_pollutant_totals,
    filter_usable_readings,
)
from sensorlake.operators.ranking import first_per_key
from sensorlake.operators.readings import latest_first_key
from sensorlake.operators.ridership import (
    compute_hourly_boardings,
    compute_station_loads,
)
from sensorlake.operators.spatial import (
    join_positions_within_radius,
    sum_hourly_within_radius,
    join_nearest,
)
from sensorlake.schemas import POSITION_COLUMNS


def nearest_station_per_stop(
    stops: DataFrame, stations: DataFrame, radius_m: float = 5_000
) -> DataFrame:
    """Return every stop with its nearest station and the number of stations within ``radius_m``."""
    nearest_stations = join_nearest(stops, stations, "location_id", radius_m)
    return nearest_stations.select(
        "stop_id",
        "location_id",
        "distance_m",
        F.col("in_reach").alias("stations_in_reach"),
    )


def pollution_correlation(
    counts: DataFrame,
    stops: DataFrame,
    stations: DataFrame,
    gold: DataFrame,
    sensors: DataFrame,
    max_lag_hours: int = 3,
    min_pairs: int = 24,
) -> DataFrame:
    """Correlate boardings near each station with its pollutant levels 0 to ``max_lag_hours`` hours later."""
    totals = aggregate_pollutant_totals(
        filter_usable_readings(gold),
        get_sensor_pollutants(sensors),
        "location_id",
        "hour",
    )
    lagged_loads = (
        compute_station_loads(counts, stops, stations)
        .withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))))
        .withColumn("hour", F.col("hour") + F.col("lag_hours"))
    )
    return (
        lagged_loads.join(
            totals.withColumn("level", mean_value()), ["location_id", "hour"]
        )
        .groupBy("location_id", "pollutant", "lag_hours")
        .agg(
            F.count("*").alias("pairs"),
            safe_correlation("load", "level").alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def boardings_with_latest_reading(
    counts: DataFrame,
    stops: DataFrame,
    stations: DataFrame,
    gold: DataFrame,
    sensors: DataFrame,
    radius_m: float = 2_000,
    max_age_hours: int = 3,
) -> DataFrame:
    """Join hourly boardings to the nearest PM2.5 station's latest reading as of the start of the hour.

    The as-of join runs as an equi-join: only the last reading at or before each hour boundary can
    match, and it is exploded to the few hours for which it is at most ``max_age_hours`` old.
    """
    pm25_sensors = sensors.filter(F.col("pollutant") == PM25)
    pm25_stations = stations.join(pm25_sensors, "location_id", "left_semi")
    nearest_stations = join_nearest(stops, pm25_stations, "location_id", radius_m)

    reading_micros = F.unix_micros("utc_timestamp")
    ceil_hour = to_epoch_hour(F.timestamp_micros(reading_micros - 1)) + 1
    readings = join_lookups(
        filter_usable_readings(gold), pm25_sensors.select("sensor_id")
    ).select(
        "location_id", ceil_hour.alias("hour"), "utc_timestamp", "measurement_value"
    )
    join_keys = ["location_id", "hour"]
    order_by = [latest_first_key(), "measurement_value"]
    candidates = (
        first_per_key(readings, join_keys, order_by)
        .withColumn(
            "hour", F.explode(F.sequence("hour", F.col("hour") + max_age_hours))
        )
        .filter((F.col("hour") - max_age_hours) * MICROS_PER_HOUR <= reading_micros)
    )
    return (
        compute_hourly_boardings(counts)
        .join(nearest_stations.select("stop_id", "location_id"), "stop_id", "left")
        .join(first_per_key(candidates, join_keys, order_by), join_keys, "left")
        .select(
            "stop_id",
            hour_start("hour").alias("hour_start"),
            "boardings",
            "location_id",
            F.col("utc_timestamp").alias("reading_time"),
            F.col("measurement_value").alias("pm25"),
        )
    )


def stop_pm25_interpolation(
    stops: DataFrame,
    stations: DataFrame,
    gold: DataFrame,
    sensors: DataFrame,
    radius_m: float = 5_000,
    min_distance_m: float = 100,
) -> DataFrame:
    """Interpolate daily PM2.5 at each stop from nearby stations, weighted by inverse squared distance."""
    weight = 1 / F.pow(F.greatest("distance_m", F.lit(min_distance_m)), 2)
    return (
        join_positions_within_radius(stops, stations, radius_m)
        .join(
            compute_pm25_levels(gold, sensors, "location_id", "reading_date"),
            "location_id",
        )
        .groupBy(*POSITION_COLUMNS, "reading_date")
        .agg(
            F.count("*").alias("station_count"),
            (F.sum(weight * F.col("level")) / F.sum(weight)).alias("pm25_estimate"),
        )
        .join(stops, POSITION_COLUMNS)
        .select("stop_id", "reading_date", "station_count", "pm25_estimate")
    )


def rider_exposure(
    counts: DataFrame,
    stops: DataFrame,
    stations: DataFrame,
    gold: DataFrame,
    sensors: DataFrame,
    radius_m: float = 2_000,
) -> DataFrame:
    """Compute mean PM2.5 exposure, weighted by boardings, per transport mode and date."""
    totals = aggregate_pm25_totals(
        filter_usable_readings(gold), sensors, "location_id", "hour"
    )
    station_totals = totals.select("location_id", "hour", "readings", "value_sum")
    nearby_totals = sum_hourly_within_radius(
        stops, stations, station_totals, "location_id", radius_m
    )
    levels = nearby_totals.withColumn("level", mean_value())
    covered_boardings = F.sum(
        F.when(all_not_null("level"), F.col("boardings")).otherwise(0)
    )
    total_exposure = F.sum(F.col("boardings") * F.col("level"))
    return (
        compute_hourly_boardings(counts)
        .join(stops, "stop_id")
        .join(levels, [*POSITION_COLUMNS, "hour"], "left")
        .groupBy(
            F.coalesce("transport_mode", F.lit("unknown")).alias("transport_mode"),
            to_utc_date(hour_start("hour")).alias("travel_date"),
        )
        .agg(
            F.sum("boardings").alias("boardings"),
            covered_boardings.alias("covered_boardings"),
            F.try_divide(total_exposure, covered_boardings).alias("mean_exposure"),
        )
    )
