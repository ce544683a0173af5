"""Queries for the dashboard's KPIs, map and tables."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import readings
from sensorlake.operators.ordering import sort_with_skew_handling
from sensorlake.reports import dashboard, intake
from sensorlake.sources.tables import Tables


def responses_to_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the three headline KPIs directly from raw responses, without writing any data."""
    return intake.responses_to_kpis(Tables(spark, tables_dir).responses)


def total_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows in Gold."""
    return Tables(spark, tables_dir).gold.agg(dashboard.total_measurements())


def unique_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the distinct sensors in Gold."""
    return Tables(spark, tables_dir).gold.agg(dashboard.unique_sensors())


def mean_measurement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean measurement value in Gold."""
    return Tables(spark, tables_dir).gold.agg(dashboard.mean_measurement())


def format_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean measurement value with its dashboard display label."""
    return dashboard.with_mean_label(mean_measurement(spark, tables_dir))


def dashboard_kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the headline KPIs as of each merge."""
    return dashboard.kpi_history(Tables(spark, tables_dir).gold)


def latest_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest reading for each station and sensor."""
    gold_df = Tables(spark, tables_dir).gold.drop("ingest_date")
    return readings.latest_per_sensor(gold_df, first_by=["last_updated"])


def latest_pm25_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean of each PM2.5 sensor's latest reading."""
    tables = Tables(spark, tables_dir)
    return dashboard.latest_pm25_mean(tables.gold, tables.sensors)


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one map point for each reading with coordinates."""
    return dashboard.map_points(Tables(spark, tables_dir).gold)


def sensor_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sensor's time series, numbered from newest to oldest."""
    return dashboard.sensor_series(Tables(spark, tables_dir).gold)


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all Gold rows in the dashboard's sort order, newest first."""
    return sort_with_skew_handling(
        Tables(spark, tables_dir).gold, dashboard.dashboard_sort_order()
    )


def recent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 100 most recent rows in Gold."""
    return dashboard.recent_readings(Tables(spark, tables_dir).gold)
