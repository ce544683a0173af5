"""K-nearest-neighbor search that avoids pairing each centre with every point in a dense area.

Points in sparse grid cells are joined by distance. A dense cell is represented by its bounding
sphere instead. Every such sphere holds at least k points, so the smallest distance to a sphere's
far side bounds the search, and spheres entirely beyond that bound are pruned. The rest are split
into finer cells, which tighten the bound, until no dense cells remain.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import distance_m, to_ecef, has_valid_coordinates
from sensorlake.operators.joins import salted_join
from sensorlake.operators.ranking import top_per_key
from sensorlake.operators.spatial import join_within_radius
from sensorlake.schemas import POSITION_COLUMNS
from sensorlake.sources.scratch import materialize

# A cell with more points than this is split.
DENSE_CELL_THRESHOLD = 512

_WIDEST_M, _FINEST_M, _SPLIT = 16_384.0, 0.001, 4
_ROWS_PER_SLICE = 10_000


def find_k_nearest(
    centres: DataFrame,
    points: DataFrame,
    centre_id: str,
    point_id: str,
    radius_col: str,
    limit: int,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return each centre's ``limit`` nearest points within its ``radius_col``, breaking ties by lowest id.

    The result has both ids, ``distance_m`` and the 1-based rank ``seq_no``.
    """
    pairs = find_candidate_pairs(
        centres, points, centre_id, point_id, radius_col, limit, crowd
    )
    return top_per_key(pairs, [centre_id], ["distance_m", point_id], limit)


def find_candidate_pairs(
    centres: DataFrame,
    points: DataFrame,
    centre_id: str,
    point_id: str,
    radius_col: str,
    limit: int,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the candidate (centre, point) pairs that :func:`find_k_nearest` ranks."""
    crowd, width = max(crowd, limit), _WIDEST_M
    centres = centres.select(
        centre_id, *POSITION_COLUMNS, F.col(radius_col).cast("double").alias("bound")
    )
    valid_points = points.filter(has_valid_coordinates()).select(
        point_id, *POSITION_COLUMNS
    )
    # Among points with identical coordinates, only the lowest ids can appear in the result.
    points = top_per_key(valid_points, POSITION_COLUMNS, [point_id], limit).drop(
        "seq_no"
    )
    output_cols = [centre_id, point_id, "distance_m"]
    if (
        valid_points.groupBy(_grid_cell(width))
        .count()
        .filter(F.col("count") > crowd)
        .isEmpty()
    ):
        return join_within_radius(centres, points, "bound").select(*output_cols)

    spheres, sparse_points, points = _split_dense_cells(
        points.withColumn("cell", F.lit(0)), width, crowd
    )
    pair_dfs = [join_within_radius(centres, sparse_points, "bound")]
    candidate_cells = join_within_radius(
        centres.withColumn("reach", F.col("bound") + width), spheres, "reach"
    )
    while True:
        upper_bound = F.min(F.col("distance_m") + F.col("extent")).over(
            Window.partitionBy(centre_id)
        )
        open_cells = candidate_cells.withColumn(
            "bound", F.least("bound", upper_bound)
        ).filter("distance_m - extent <= bound")
        open_cells = materialize(
            open_cells.select(
                *centres.columns, F.col("cell").alias("parent"), "extent"
            ),
            "opened",
        )
        max_extent = open_cells.agg(F.max("extent")).first()[0]
        if max_extent is None:
            return reduce(DataFrame.union, (df.select(*output_cols) for df in pair_dfs))
        width = min(width, 2 * max_extent) / _SPLIT
        spheres, sparse_points, points = _split_dense_cells(points, width, crowd)
        pair_dfs.append(
            _join_opened_cells(open_cells, sparse_points).filter("distance_m <= bound")
        )
        candidate_cells = _join_opened_cells(open_cells, spheres)


def _grid_cell(width: float) -> Column:
    return F.struct(
        *(F.floor(axis / width).alias(name) for name, axis in to_ecef().items())
    )


def _split_dense_cells(
    points: DataFrame, width: float, crowd: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Subdivide each ``cell``. Return the dense subcells' spheres, the points in sparse subcells, and the rest."""
    points = points.withColumnRenamed("cell", "parent").withColumn(
        "cell", F.xxhash64("parent", _grid_cell(width))
    )
    cells = points.groupBy("parent", "cell").agg(
        *_bounding_sphere_aggregates(), F.count("*").alias("points")
    )
    spheres = cells.filter((F.col("points") > crowd) & F.lit(width > _FINEST_M)).drop(
        "points"
    )
    spheres = materialize(spheres, "crowds")
    dense_cells = spheres.drop(*POSITION_COLUMNS)
    salt = F.xxhash64(*POSITION_COLUMNS)
    tagged_points = materialize(
        salted_join(
            points, dense_cells, ["parent", "cell"], salt, _ROWS_PER_SLICE, "left"
        ),
        "points",
    )
    return (
        spheres,
        tagged_points.filter("extent IS NULL").drop("extent"),
        tagged_points.filter("extent > 0").drop("parent", "extent"),
    )


def _bounding_sphere_aggregates() -> list[Column]:
    """Return aggregates for the centre of the points' bounding box and a radius (``extent``) enclosing them."""
    axes = to_ecef().values()
    x, y, z = ((F.min(axis) + F.max(axis)) / 2 for axis in axes)
    diagonal = reduce(F.hypot, (F.max(axis) - F.min(axis) for axis in axes))
    return [
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("latitude"),
        F.degrees(F.atan2(y, x)).alias("longitude"),
        # The margins allow for the Earth's curvature within a cell and for rounding error.
        (1.001 * diagonal / 2 + _FINEST_M).alias("extent"),
    ]


def _join_opened_cells(open_cells: DataFrame, children: DataFrame) -> DataFrame:
    """Join each centre to the ``children`` (points or spheres) of its unpruned cells, adding ``distance_m``."""
    children = children.withColumnsRenamed(
        {"latitude": "_latitude", "longitude": "_longitude"}
    )
    pairs = salted_join(
        open_cells.drop("extent"),
        children,
        ["parent"],
        F.xxhash64(*POSITION_COLUMNS),
        _ROWS_PER_SLICE,
    )
    return pairs.withColumn(
        "distance_m",
        distance_m(*map(F.col, [*POSITION_COLUMNS, "_latitude", "_longitude"])),
    )
