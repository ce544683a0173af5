"""Queries on sensor health and per-sensor time series."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.publish import publish_sensor_sketches
from sensorlake.reports import sensors, series
from sensorlake.sources.scratch import create_scratch_folder
from sensorlake.sources.tables import Tables

# End of the last day covered by the exported Gold table.
GOLD_UNTIL = datetime(2024, 3, 4, tzinfo=UTC)


def sensor_position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sensor's position history as SCD Type 2 validity intervals."""
    return sensors.position_history(Tables(spark, tables_dir).gold)


def sensor_freshness(
    spark: SparkSession, tables_dir: str, check_time: datetime = GOLD_UNTIL
) -> DataFrame:
    """Report each catalogued sensor's last reading time and hourly coverage over the past week."""
    tables = Tables(spark, tables_dir)
    return sensors.freshness(tables.sensors, tables.gold, check_time)


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find reporting gaps longer than three hours, which need backfilling."""
    return sensors.reporting_gaps(Tables(spark, tables_dir).gold)


def backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each station's overlapping sensor gaps into a minimal set of backfill intervals."""
    return sensors.backfill_requests(Tables(spark, tables_dir).gold)


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of six or more consecutive readings with an identical value."""
    return sensors.stuck_runs(Tables(spark, tables_dir).gold)


def spike_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect outliers per sensor using the median absolute deviation, which is robust to spikes."""
    return sensors.spike_outliers(Tables(spark, tables_dir).gold)


def approx_unique_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct sensor counts per day and trailing week from persisted daily sketches."""
    gold = Tables(spark, tables_dir).gold
    sketch_dir = create_scratch_folder(spark, "sketches")
    return sensors.active_sensors(publish_sensor_sketches(gold, sketch_dir))


def rolling_24h_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each sensor's hourly mean and trailing 24-hour mean."""
    return series.rolling_24h_mean(Tables(spark, tables_dir).gold)


def hourly_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample each sensor's readings to hourly means, linearly interpolating short gaps."""
    return series.hourly_gap_fill(Tables(spark, tables_dir).gold)


def series_downsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downsample each sensor's series to first, last, min and max values per six-hour bucket."""
    return series.downsample(Tables(spark, tables_dir).gold)
