"""Queries that combine pollution readings with public transport ridership."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.reports import transit
from sensorlake.sources.tables import Tables


def nearest_station_per_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every stop with its nearest station, if one is within 5 km."""
    tables = Tables(spark, tables_dir)
    return transit.nearest_station_per_stop(tables.stops, tables.stations)


def transit_pollution_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate nearby boardings with each station's pollutant levels up to three hours later."""
    tables = Tables(spark, tables_dir)
    return transit.pollution_correlation(
        tables.counts, tables.stops, tables.stations, tables.gold, tables.sensors
    )


def transit_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join hourly boardings to the latest nearby PM2.5 reading as of the start of the hour."""
    tables = Tables(spark, tables_dir)
    return transit.boardings_with_latest_reading(
        tables.counts, tables.stops, tables.stations, tables.gold, tables.sensors
    )


def stop_pm25_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 at each stop from nearby stations."""
    tables = Tables(spark, tables_dir)
    return transit.stop_pm25_interpolation(
        tables.stops, tables.stations, tables.gold, tables.sensors
    )


def rider_exposure_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean PM2.5 exposure per transport mode and day, weighted by boardings."""
    tables = Tables(spark, tables_dir)
    return transit.rider_exposure(
        tables.counts, tables.stops, tables.stations, tables.gold, tables.sensors
    )
