"""Distance joins, implemented as equi-joins on the cells of a 3D Earth-centred (ECEF) grid.

Inputs need ``latitude`` and ``longitude``. Rows with null or out-of-range coordinates never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import distance_m, to_ecef, has_valid_coordinates
from sensorlake.functions.times import HOURS_PER_WEEK
from sensorlake.operators.joins import salted_join
from sensorlake.schemas import POSITION_COLUMNS

_CELL_KEY = ["_width", "_x", "_y", "_z"]

# Pad the search radius so that rounding errors cannot drop a point on the boundary.
_MARGIN_M = 0.01

# A dense cell is small in bytes but expensive to join, so the salting threshold is low.
_CIRCLES_PER_SLICE = 256


def join_within_radius(
    centres: DataFrame, points: DataFrame, radius: float | str
) -> DataFrame:
    """Join each centre to every point within ``radius`` metres (inclusive), adding ``distance_m``.

    ``radius`` is a number or a column of ``centres``. The result has the centre's position and
    the other columns of both sides. Cells are at least as wide as a circle, so a circle overlaps at most
    eight, and each pair matches in exactly one. Circles of very different sizes use separate grids.
    """
    centres = centres.filter(has_valid_coordinates())
    if isinstance(radius, str):
        radius_expr = F.col(radius).cast("double")
        centres = centres.filter(radius_expr >= 0)
        cell_width = F.pow(4, F.ceil(F.log(4.0, 2 * (radius_expr + 1))))
        # Safe to collect: at most 17 powers of four, regardless of the number of circles.
        cell_widths = [
            row[0] for row in centres.select(cell_width).distinct().collect()
        ]
    else:
        radius_expr = F.lit(radius)
        cell_widths = [2.0 * (max(radius, 0) + 1)]
        cell_width = F.lit(cell_widths[0])

    axes = to_ecef()
    circle_cells = centres.withColumn("_width", cell_width)
    for name, axis in axes.items():
        min_cell, max_cell = (
            F.floor((axis + sign * (radius_expr + _MARGIN_M)) / cell_width)
            for sign in (-1, 1)
        )
        circle_cells = circle_cells.withColumn(
            f"_{name}", F.explode(F.sequence(min_cell, max_cell))
        )
    point_cells = (
        points.filter(has_valid_coordinates())
        .withColumn("_width", F.explode(F.lit(cell_widths).cast("array<double>")))
        .withColumns(
            {f"_{name}": F.floor(axis / F.col("_width")) for name, axis in axes.items()}
        )
        .withColumnsRenamed({"latitude": "_latitude", "longitude": "_longitude"})
    )
    coordinate_cols = map(F.col, ["latitude", "longitude", "_latitude", "_longitude"])
    return (
        salted_join(
            circle_cells,
            point_cells,
            _CELL_KEY,
            F.xxhash64(*POSITION_COLUMNS),
            _CIRCLES_PER_SLICE,
        )
        .withColumn("distance_m", distance_m(*coordinate_cols))
        .filter(F.col("distance_m") <= radius_expr)
        .drop(*_CELL_KEY, "_latitude", "_longitude")
    )


def join_positions_within_radius(
    centres: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Apply :func:`join_within_radius` to the distinct positions in ``centres``.

    Aggregate the result by position and join it back to the centres. Any number of co-located
    centres then costs the same as a single one.
    """
    return join_within_radius(
        centres.select(*POSITION_COLUMNS).distinct(), points, radius
    )


def sum_hourly_within_radius(
    centres: DataFrame,
    points: DataFrame,
    hourly_df: DataFrame,
    point_id_col: str,
    radius: float,
) -> DataFrame:
    """Sum the metrics of all ``points`` within ``radius``, per centre position and hour.

    ``hourly_df`` has one row per ``point_id_col`` and ``hour``, and its other columns are the metrics.
    They are packed into one row per point and week before the join. Joined pairs are aggregated
    map-side and never shuffled: a position emits one row per hour for each cell it overlaps.
    """
    metric_cols = [
        name for name in hourly_df.columns if name not in (point_id_col, "hour")
    ]
    weekly_df = (
        hourly_df.groupBy(point_id_col, F.floor(F.col("hour") / HOURS_PER_WEEK))
        .agg(F.collect_list(F.struct("hour", *metric_cols)).alias("hours"))
        .join(points, point_id_col)
        .select(*POSITION_COLUMNS, "hours")
    )
    return (
        join_positions_within_radius(centres, weekly_df, radius)
        .select(*POSITION_COLUMNS, F.inline("hours"))
        .groupBy(*POSITION_COLUMNS, "hour")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def join_nearest(
    centres: DataFrame, points: DataFrame, point_id_col: str, radius: float
) -> DataFrame:
    """Left-join each centre to its nearest point within ``radius``, breaking ties by lowest id.

    Adds ``point_id_col`` and ``distance_m``, both null if there is no such point, and
    ``in_reach``, the number of points within ``radius``.
    """
    point_positions = points.groupBy(*POSITION_COLUMNS).agg(
        F.min(point_id_col).alias(point_id_col), F.count("*").alias("points")
    )
    nearest_df = (
        join_positions_within_radius(centres, point_positions, radius)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.min(F.struct("distance_m", point_id_col)).alias("best"),
            F.sum("points").alias("total"),
        )
    )
    return centres.join(nearest_df, POSITION_COLUMNS, "left").select(
        *centres.columns,
        F.col("best")[point_id_col].alias(point_id_col),
        F.col("best.distance_m").alias("distance_m"),
        F.coalesce("total", F.lit(0)).alias("in_reach"),
    )
