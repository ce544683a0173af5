"""Single-linkage clusters of positions, found without comparing all pairs in a dense spot.

Positions are grouped into grid cells so small that all members of one are linked. Two nearby
cells then only need to know whether *any* link joins them. One member of each usually proves
that, or their bounding boxes rule it out. If neither does, small cells compare their members,
and crowded ones are subdivided and the question is put to their parts.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    to_ecef,
    has_valid_coordinates,
)
from sensorlake.operators.components import connected_components
from sensorlake.operators.spatial import join_within_radius
from sensorlake.schemas import POSITION_COLUMNS
from sensorlake.sources.scratch import materialize

_AXES = ("x", "y", "z")
_SUBDIVISIONS = 4
# Cells of this depth are micrometres wide; coordinates cannot tell their members apart.
_MAX_DEPTH = 15
_MARGIN_M = 0.001


def cluster_single_linkage(
    points: DataFrame, point_id: str, link_m: float, max_comparisons: int = 1_024
) -> DataFrame:
    """Cluster the points that are chained together by distances of at most ``link_m``.

    Returns ``point_id``, ``cluster_id`` (the cluster's lowest id) and ``cluster_size`` for every
    point. One without a position is a cluster of its own. Two cells are subdivided rather than
    compared if that would take more than ``max_comparisons``.
    """
    chord = 2 * EARTH_RADIUS_M * math.sin(link_m / (2 * EARTH_RADIUS_M))
    width = (chord - _MARGIN_M) / math.sqrt(3)
    spots = materialize(
        points.filter(has_valid_coordinates())
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(point_id).alias("id"), F.count("*").alias("points"))
        .withColumns(to_ecef()),
        "spots",
    )
    cells = _summarize_cells(spots, width)
    components = connected_components(
        _find_linked_cells(spots, cells, width, link_m, max_comparisons)
    )

    labelled = cells.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select("cell", "id", "points", F.coalesce("component", "id").alias("component"))
    labelled = materialize(labelled, "cells")
    clusters = labelled.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.sum("points").alias("cluster_size")
    )
    # Stored, so that the join below may split a cluster that holds most of the cells.
    labels = labelled.select("cell", "component").join(
        materialize(clusters, "sites"), "component"
    )
    located = points.withColumns(to_ecef()).select(
        point_id, F.when(has_valid_coordinates(), _grid_cell(width)).alias("cell")
    )
    return located.join(labels, "cell", "left").select(
        point_id,
        F.coalesce("cluster_id", point_id).alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _grid_cell(width: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / width).alias(axis) for axis in _AXES))


def _summarize_cells(spots: DataFrame, width: float) -> DataFrame:
    """Per occupied cell: its parent, one member, the number of its spots and their bounding box."""
    return (
        spots.groupBy(
            _grid_cell(width * _SUBDIVISIONS).alias("parent"),
            _grid_cell(width).alias("cell"),
        )
        .agg(
            F.min(F.struct("id", *POSITION_COLUMNS)).alias("member"),
            F.count("*").alias("spots"),
            F.sum("points").alias("points"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
        .select("*", "member.*")
        .drop("member")
    )


def _find_linked_cells(
    spots: DataFrame,
    cells: DataFrame,
    width: float,
    link_m: float,
    max_comparisons: int,
) -> DataFrame:
    """The pairs of cells, by their ids ``a`` and ``b``, that at least one link joins."""
    is_link = (
        distance_m(
            *(F.col(f"{side}.{axis}") for side in "lr" for axis in POSITION_COLUMNS)
        )
        <= link_m
    )
    gaps = (
        F.expr(f"greatest(0, l.low_{a} - r.high_{a}, r.low_{a} - l.high_{a})")
        for a in _AXES
    )
    may_link = F.sqrt(reduce(add, (gap * gap for gap in gaps))) <= link_m + _MARGIN_M

    # A cell's members are all within a link of each other, so those of linked cells within three.
    left, right = (
        cells.select(*POSITION_COLUMNS, F.struct("*").alias(side)) for side in "lr"
    )
    pairs = join_within_radius(left, right, 3 * link_m + _MARGIN_M).filter(
        "l.id < r.id"
    )
    pairs = pairs.select(F.col("l.id").alias("a"), F.col("r.id").alias("b"), "l", "r")

    links = []
    for depth in range(_MAX_DEPTH + 1):
        crowded = (F.expr("l.spots * r.spots") > max_comparisons) & F.lit(
            depth < _MAX_DEPTH
        )
        pairs = materialize(
            pairs.filter(may_link).select(
                "a",
                "b",
                F.col("l.cell").alias("l_cell"),
                F.col("r.cell").alias("r_cell"),
                is_link.alias("linked"),
                crowded.alias("crowded"),
            ),
            "pairs",
        )
        linked = pairs.filter("linked").select("a", "b")
        undecided = pairs.join(linked, ["a", "b"], "left_anti")
        members = spots.select(_grid_cell(width).alias("parent"), *POSITION_COLUMNS)
        compared = _expand_cell_pairs(undecided.filter(~F.col("crowded")), members)
        links += [linked, compared.filter(is_link).select("a", "b")]
        if undecided.filter("crowded").isEmpty():
            break
        width /= _SUBDIVISIONS
        pairs = _expand_cell_pairs(
            undecided.filter("crowded"), _summarize_cells(spots, width)
        )
    return reduce(lambda found, more: found.union(more), links)


def _expand_cell_pairs(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Replace both cells of each pair by the ``parts`` whose parent they are."""
    for side in "lr":
        of_side = parts.select(
            F.col("parent").alias(f"{side}_cell"), F.struct("*").alias(side)
        )
        pairs = pairs.join(of_side, f"{side}_cell")
    return pairs
