"""Geospatial queries on stations, search areas and maps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import stations
from sensorlake.queries import EXPORTED_AT
from sensorlake.reports import areas, maps, neighbours
from sensorlake.sources.tables import Tables


def stations_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stations within the search radius, with their distance from the centre."""
    return stations.stations_within_radius(Tables(spark, tables_dir).stations)


def nearest_stations_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five nearest stations to poll for each search area."""
    tables = Tables(spark, tables_dir)
    return stations.nearest_stations_per_area(tables.areas, tables.stations)


def area_weekly_kpis(
    spark: SparkSession, tables_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Compute each search area's KPIs over the last seven days."""
    tables = Tables(spark, tables_dir)
    return areas.weekly_kpis(tables.areas, tables.stations, tables.gold, as_of)


def area_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate readings by search area, pollutant and day, with rollup subtotals."""
    tables = Tables(spark, tables_dir)
    return areas.daily_rollup(
        tables.areas, tables.stations, tables.gold, tables.sensors
    )


def map_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate readings into map grid cells at three zoom levels."""
    tables = Tables(spark, tables_dir)
    return maps.grid_cells(tables.gold, tables.sensors)


def map_point_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a stratified sample of at most 50 readings per map cell."""
    return maps.point_sample(Tables(spark, tables_dir).gold)


def hotspot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each day's connected components of grid cells that exceed the PM2.5 limit."""
    tables = Tables(spark, tables_dir)
    return maps.hotspot_regions(tables.gold, tables.sensors, tables.pollutants)


def station_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster stations into sites, the connected components of the neighbour graph."""
    return neighbours.station_sites(Tables(spark, tables_dir).stations)


def neighbour_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare neighbouring stations' PM2.5 series by correlation and mean absolute difference."""
    tables = Tables(spark, tables_dir)
    return neighbours.neighbour_agreement(tables.stations, tables.gold, tables.sensors)
