"""Scalable map reports: grid aggregates, stratified point samples and hotspot regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import has_valid_coordinates, to_grid_cell
from sensorlake.functions.values import all_not_null
from sensorlake.operators.components import connected_components
from sensorlake.operators.levels import (
    PM25,
    to_totals,
    mean_value,
    merge_totals,
    totals_aggregates,
    aggregate_pm25_totals,
    get_sensor_pollutants,
    filter_usable_readings,
)
from sensorlake.operators.sampling import sample_per_key
from sensorlake.schemas import POSITION_COLUMNS
from sensorlake.sources.scratch import materialize

CELL_KEY = ["cell_y", "cell_x"]


def grid_cells(
    gold: DataFrame, sensors: DataFrame, resolutions: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Aggregate readings by grid cell and pollutant at each resolution, in cells per degree."""
    readings = to_totals(filter_usable_readings(gold).filter(has_valid_coordinates()))
    cells = F.array(
        *(
            F.struct(
                F.lit(resolution).alias("cells_per_degree"),
                *(
                    index.alias(name)
                    for name, index in to_grid_cell(resolution).items()
                ),
            )
            for resolution in resolutions
        )
    )
    # Sensors rarely move, so pre-aggregating leaves about one row per sensor to explode by resolution.
    position_totals = merge_totals(readings, "sensor_id", *POSITION_COLUMNS)
    group_cols = ["cells_per_degree", *CELL_KEY, "pollutant"]
    return (
        position_totals.join(get_sensor_pollutants(sensors), "sensor_id")
        .select("*", F.inline(cells))
        .groupBy(*group_cols)
        .agg(*totals_aggregates(), F.count_distinct("sensor_id").alias("sensor_count"))
        .select(
            *group_cols,
            "readings",
            "sensor_count",
            mean_value().alias("mean_value"),
            "max_value",
        )
    )


def point_sample(
    gold: DataFrame, max_per_cell: int = 50, cells_per_degree: int = 8
) -> DataFrame:
    """Sample up to ``max_per_cell`` readings per grid cell, so sparse areas stay visible."""
    point_cols = ["sensor_id", "utc_timestamp", *POSITION_COLUMNS, "measurement_value"]
    points = gold.filter(
        all_not_null("utc_timestamp") & has_valid_coordinates()
    ).select(*point_cols)
    points = points.withColumns(to_grid_cell(cells_per_degree))
    cell_counts = points.groupBy(*CELL_KEY).agg(F.count("*").alias("cell_rows"))
    return (
        sample_per_key(points, CELL_KEY, max_per_cell)
        .join(cell_counts, CELL_KEY)
        .select(*CELL_KEY, F.col("seq_no").alias("sample_no"), "cell_rows", *point_cols)
    )


def hotspot_regions(
    gold: DataFrame,
    sensors: DataFrame,
    pollutants: DataFrame,
    cells_per_degree: int = 32,
) -> DataFrame:
    """Find daily regions of adjacent cells above the PM2.5 limit, keyed by their minimum cell."""
    readings = (
        filter_usable_readings(gold)
        .filter(has_valid_coordinates())
        .withColumns(to_grid_cell(cells_per_degree))
    )
    daily_limit = (
        pollutants.filter(F.col("pollutant") == PM25).select("daily_limit").scalar()
    )
    # The stride covers every cell index and its neighbours, so node IDs cannot collide.
    stride = 360 * cells_per_degree + 3

    def encode_node_id(dy: int = 0, dx: int = 0) -> Column:
        row_index = (
            F.unix_date("reading_date").cast("long") * stride + F.col("cell_y") + dy
        )
        return row_index * stride + F.col("cell_x") + dx

    cells = aggregate_pm25_totals(
        readings, sensors, "reading_date", *CELL_KEY
    ).withColumn("mean", mean_value())
    hotspot_cells = cells.filter(F.col("mean") > daily_limit).withColumn(
        "node", encode_node_id()
    )
    hotspot_cells = materialize(
        hotspot_cells.select("node", "reading_date", *CELL_KEY, "readings", "mean"),
        "hot-cells",
    )

    # Checking four of the eight directions finds each pair of adjacent cells exactly once.
    neighbour_ids = F.array(
        *(encode_node_id(*offset) for offset in [(0, 1), (1, -1), (1, 0), (1, 1)])
    )
    edges = hotspot_cells.select(
        F.col("node").alias("a"), F.explode(neighbour_ids).alias("b")
    )
    edges = edges.join(hotspot_cells.select(F.col("node").alias("b")), "b", "left_semi")
    return (
        hotspot_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            F.min(F.struct("reading_date", *CELL_KEY)).alias("name"),
            F.count("*").alias("cells"),
            F.sum("readings").alias("readings"),
            F.max("mean").alias("peak_mean"),
        )
        .select("name.*", "cells", "readings", "peak_mean")
    )
