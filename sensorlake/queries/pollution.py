"""Queries on pollution levels and trends by station and pollutant."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.models import trends
from sensorlake.reports import pollution
from sensorlake.sources.tables import Tables


def daily_air_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each station's worst pollutant per day, as a percentage of its daily limit."""
    tables = Tables(spark, tables_dir)
    return pollution.daily_air_index(tables.gold, tables.sensors, tables.pollutants)


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a station's daily mean exceeded the limit."""
    tables = Tables(spark, tables_dir)
    return pollution.pollution_episodes(tables.gold, tables.sensors, tables.pollutants)


def worst_stations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most polluted stations per day and pollutant."""
    tables = Tables(spark, tables_dir)
    return pollution.worst_stations_per_day(
        tables.gold, tables.sensors, tables.stations
    )


def hourly_pollutant_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot mean values to one row per station and hour, with one column per pollutant."""
    tables = Tables(spark, tables_dir)
    return pollution.hourly_pollutant_matrix(tables.gold, tables.sensors)


def local_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each pollutant's readings by local weekday and hour."""
    tables = Tables(spark, tables_dir)
    return pollution.local_hour_profile(tables.gold, tables.sensors, tables.stations)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each pollutant's median and upper percentiles, per day and overall."""
    tables = Tables(spark, tables_dir)
    return pollution.value_quantiles(tables.gold, tables.sensors)


def pollution_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a Theil-Sen trend per station and pollutant over the full history."""
    tables = Tables(spark, tables_dir)
    return trends.fit_pollution_trends(tables.gold, tables.sensors)


def trend_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test each trend for significance (Mann-Kendall), with a confidence interval for its slope."""
    tables = Tables(spark, tables_dir)
    return trends.assess_trend_significance(tables.gold, tables.sensors)


def trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each series' strongest change point and classify it as a step or a gradual drift."""
    tables = Tables(spark, tables_dir)
    return trends.detect_change_points(tables.gold, tables.sensors)


def background_and_local_excess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose each station's hourly mean into regional background and local excess."""
    tables = Tables(spark, tables_dir)
    return pollution.background_and_local_excess(
        tables.gold, tables.sensors, tables.stations
    )
