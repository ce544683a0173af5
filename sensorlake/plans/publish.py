"""Jobs that publish Gold and its derived tables to downstream consumers."""

from pyspark.sql import DataFrame

from sensorlake.operators.ordering import (
    sorted_with_row_numbers,
    sort_with_skew_handling,
)
from sensorlake.reports import dashboard, pollution
from sensorlake.reports.sensors import daily_sensor_sketches
from sensorlake.session import with_batch_tuning
from sensorlake.sources.partitioned import WriteMode, read_parquet, write_partitioned


def refresh_dashboard(gold: DataFrame, output_path: str) -> None:
    """Write the four dashboard tables under ``output_path`` so that the dashboard never reads Gold.

    The tables are ``map_points``, ``sensor_series``, ``recent_readings`` and ``headline_figures``. The
    series files are sorted by sensor, then newest first.
    """
    series_order = ["sensor_id", *dashboard.series_sort_order()]
    tables = {
        "map_points": dashboard.map_points(gold),
        "sensor_series": sort_with_skew_handling(
            dashboard.series_points(gold), series_order
        ),
        "recent_readings": dashboard.recent_readings(gold),
        "headline_figures": dashboard.with_mean_label(dashboard.headline_figures(gold)),
    }
    with with_batch_tuning(gold.sparkSession):
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{output_path}/{name}")


def export_newest_first(gold: DataFrame, output_path: str) -> None:
    """Export all of Gold with row numbers to a new directory, sorted newest first in file name order."""
    with with_batch_tuning(gold.sparkSession), sorted_with_row_numbers(
        gold, dashboard.dashboard_sort_order()
    ) as sorted_df:
        sorted_df.write.parquet(output_path)


def publish_daily_summary(
    gold: DataFrame, sensors: DataFrame, pollutants: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite the planners' daily summary for the dates in ``gold``, and return the full table."""
    return _overwrite_date_partitions(
        pollution.daily_station_summary(gold, sensors, pollutants), output_path
    )


def publish_sensor_sketches(gold: DataFrame, output_path: str) -> DataFrame:
    """Write a sensor sketch for each date in ``gold``, and return all stored sketches."""
    return _overwrite_date_partitions(daily_sensor_sketches(gold), output_path)


def _overwrite_date_partitions(df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite only the date partitions in ``df``, so a daily run needs only recent dates' readings."""
    write_partitioned(df, output_path, ["reading_date"], WriteMode.SAME_PARTITIONS)
    return read_parquet(df.sparkSession, output_path, df.schema)
