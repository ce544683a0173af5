"""Metrics per search area. Gold is pre-aggregated per station to limit fan-out in the area join."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.levels import (
    mean_value,
    totals_aggregates,
    get_sensor_pollutants,
    aggregate_pollutant_totals,
    filter_usable_readings,
)
from sensorlake.operators.readings import filter_lookback_window
from sensorlake.operators.stations import stations_in_areas
from sensorlake.reports.dashboard import partial_kpi_aggregates, final_kpi_aggregates
from sensorlake.reports.pollution import period_label


def weekly_kpis(
    areas: DataFrame, stations: DataFrame, gold: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute KPIs per area with a one-week lookback from ``as_of``, including empty areas."""
    partial_kpis = (
        filter_lookback_window(gold, as_of)
        .groupBy("location_id", "sensor_id")
        .agg(*partial_kpi_aggregates())
    )
    area_kpis = (
        stations_in_areas(areas, stations)
        .join(partial_kpis, "location_id", "left")
        .groupBy("area_id")
        .agg(
            F.count_distinct("location_id").alias("station_count"),
            *final_kpi_aggregates()
        )
    )
    count_cols = ["station_count", "total_measurements", "unique_sensors"]
    return (
        areas.select("area_id").join(area_kpis, "area_id", "left").fillna(0, count_cols)
    )


def daily_rollup(
    areas: DataFrame, stations: DataFrame, gold: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Aggregate readings by area, pollutant and date, with a subtotal over all dates."""
    group_cols = ["location_id", "pollutant"]
    daily_totals = aggregate_pollutant_totals(
        filter_usable_readings(gold),
        get_sensor_pollutants(sensors),
        "location_id",
        "reading_date",
    )
    # Aggregating to one row per station, pollutant and period avoids a distinct count of stations.
    by_period = daily_totals.groupingSets(
        [[*group_cols, "reading_date"], group_cols], *group_cols, "reading_date"
    )
    return (
        by_period.agg(*totals_aggregates())
        .join(stations_in_areas(areas, stations), "location_id")
        .groupBy("area_id", "pollutant", "reading_date")
        .agg(*totals_aggregates(), F.count("*").alias("station_count"))
        .select(
            "area_id",
            "pollutant",
            period_label(),
            "readings",
            "station_count",
            mean_value().alias("mean_value"),
            "max_value",
        )
    )
