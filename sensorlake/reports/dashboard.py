"""Dashboard reports: KPIs, map points, sensor time series and recent readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import all_not_null, format_mean, nan_to_null
from sensorlake.operators.levels import (
    PM25,
    get_sensor_pollutants,
    filter_usable_readings,
)
from sensorlake.operators.ordering import add_row_numbers, add_running_totals
from sensorlake.operators.ranking import first_per_key
from sensorlake.operators.readings import latest_first_key
from sensorlake.schemas import GOLD, POSITION_COLUMNS

# Number of rows shown in the dashboard table.
RECENT_ROWS = 100


def total_measurements() -> Column:
    """Return an aggregate that counts all rows, including duplicates and rows with null keys."""
    return F.count("*").alias("total_measurements")


def unique_sensors() -> Column:
    """Return an aggregate for the exact distinct count of sensor IDs, regardless of station."""
    return F.count_distinct("sensor_id").alias("unique_sensors")


def mean_measurement() -> Column:
    """Return an aggregate for the mean value across all pollutants, ignoring null and NaN."""
    return F.avg(nan_to_null("measurement_value")).alias("mean_measurement")


def headline_figures(readings: DataFrame) -> DataFrame:
    """Compute the three headline KPIs in a single pass."""
    return readings.agg(total_measurements(), unique_sensors(), mean_measurement())


def with_mean_label(kpis: DataFrame) -> DataFrame:
    """Add ``mean_label``, the mean formatted for display."""
    return kpis.withColumn("mean_label", format_mean("mean_measurement"))


def partial_kpi_aggregates() -> list[Column]:
    """Return partial aggregates that :func:`final_kpi_aggregates` rolls up to a coarser grain."""
    value = nan_to_null("measurement_value")
    return [
        F.count("*").alias("rows"),
        F.count(value).alias("valued_rows"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("value_sum"),
    ]


def final_kpi_aggregates() -> list[Column]:
    """Return aggregates that combine per-sensor :func:`partial_kpi_aggregates` into KPIs."""
    return [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_measurements"),
        unique_sensors(),
        F.try_divide(F.sum("value_sum"), F.sum("valued_rows")).alias(
            "mean_measurement"
        ),
    ]


def kpi_history(gold: DataFrame) -> DataFrame:
    """Compute the cumulative KPIs as of each merge.

    Each sensor is counted only in the merge where it first appears, which turns the distinct
    count into a running sum.
    """
    new_sensor_counts = (
        gold.filter(all_not_null("sensor_id"))
        .groupBy("sensor_id")
        .agg(F.min("last_updated").alias("last_updated"))
        .groupBy("last_updated")
        .agg(F.count("*").alias("debuts"))
    )
    merge_stats = gold.groupBy("last_updated").agg(*partial_kpi_aggregates())
    merge_stats = merge_stats.join(new_sensor_counts, "last_updated", "left").fillna(
        {"debuts": 0}
    )
    sum_cols = ["rows", "debuts", "valued_rows", "value_sum"]
    return add_running_totals(merge_stats, [], "last_updated", sum_cols).select(
        F.col("last_updated").alias("merged_at"),
        F.col("rows").alias("inserted_rows"),
        F.col("rows_so_far").alias("total_measurements"),
        F.col("debuts_so_far").alias("unique_sensors"),
        F.try_divide("value_sum_so_far", "valued_rows_so_far").alias(
            "mean_measurement"
        ),
    )


def latest_pm25_mean(gold: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the mean and timestamp range of the latest usable reading from each PM2.5 sensor."""
    readings = filter_usable_readings(gold).select(
        "sensor_id", "utc_timestamp", "measurement_value"
    )
    latest = first_per_key(
        readings, ["sensor_id"], [latest_first_key(), "measurement_value"]
    )
    return latest.join(get_sensor_pollutants(sensors, PM25), "sensor_id").agg(
        F.count("*").alias("sensor_count"),
        F.avg("measurement_value").alias("mean_latest"),
        F.min("utc_timestamp").alias("oldest_reading"),
        F.max("utc_timestamp").alias("newest_reading"),
    )


def map_points(gold: DataFrame) -> DataFrame:
    """Return one point per reading that has both coordinates. Scaling is left to the renderer."""
    return gold.filter(all_not_null(*POSITION_COLUMNS)).select(
        *POSITION_COLUMNS, "measurement_value"
    )


def series_points(gold: DataFrame) -> DataFrame:
    """Return each sensor's time series points, without sorting or resampling."""
    readings = gold.filter(all_not_null("sensor_id", "utc_timestamp"))
    return readings.select("sensor_id", "utc_timestamp", "measurement_value")


def series_sort_order() -> list[Column]:
    """Return the sort order for a sensor's time series, newest first."""
    return [F.desc("utc_timestamp"), F.asc_nulls_last("measurement_value")]


def sensor_series(gold: DataFrame) -> DataFrame:
    """Return each sensor's time series with row numbers assigned newest first."""
    numbered = add_row_numbers(series_points(gold), ["sensor_id"], series_sort_order())
    return numbered.select("sensor_id", "seq_no", "utc_timestamp", "measurement_value")


def dashboard_sort_order() -> list[Column]:
    """Return a deterministic sort order: newest first, with all other columns as tiebreakers."""
    tiebreaker_cols = [name for name in GOLD.names if name != "utc_timestamp"]
    return [F.desc_nulls_last("utc_timestamp"), *map(F.asc_nulls_last, tiebreaker_cols)]


def recent_readings(gold: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the latest ``limit`` rows, numbered. A per-partition top-N avoids a global sort."""
    seq_no = F.row_number().over(Window.orderBy(*dashboard_sort_order()))
    return (
        gold.sort(*dashboard_sort_order())
        .limit(limit)
        .select(seq_no.alias("seq_no"), *GOLD.names)
    )
