"""An hourly PM2.5 surface with uncertainty, by kriging on a log scale.

How quickly levels stop agreeing with distance is learned once from all stations. Each area and
hour is then a small Gaussian-process regression. Stations are pooled in cells that are small
next to the points being estimated and grow with the distance from them. Each point thus sees its
own neighbourhood in detail, and the regression stays small however crowded the area is.

Areas and stations are never paired in a shuffle. Nearby areas share a tile, which receives each
day of a station's levels once and pools them for all its areas.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import (
    EARTH_RADIUS_M,
    offset_position,
    distance_m,
    to_ecef,
    has_valid_coordinates,
)
from sensorlake.functions.times import epoch_hour_to_day, hour_start
from sensorlake.operators.levels import compute_pm25_levels
from sensorlake.operators.spatial import join_within_radius
from sensorlake.schemas import POSITION_COLUMNS
from sensorlake.session import get_task_count
from sensorlake.sources.scratch import materialize

# Stations this far outside an area still inform it.
_SEARCH_RADIUS_M = 10_000
# Areas share a tile of this width, or a wider one if they reach further.
_TILE_SIZE_M = 65_536
# The innermost pooling cells around a point end here, and each further ring is twice as wide.
_MIN_CELL_SIZE_M = 50
# The scales at which agreement is measured, and the correlation lengths that are tried.
# Each scale divides the last, so that no cell straddles two of the widest.
_SCALES_M = (1_000.0, 4_000.0, 16_000.0, 64_000.0)
_RANGES_M = (1_000.0, 2_000.0, 4_000.0, 8_000.0, 16_000.0, 32_000.0, 64_000.0)
_MIN_VARIANCE = 1e-4
# Numbers in the covariance matrices that a task solves at once.
_SOLVE_BUDGET = 4_000_000
_AREAS_PER_BATCH = 64
_CELL_MEAN_COLUMNS = ["east", "north", "log_level", "stations"]
_AREA_COLUMNS = ["area_id", "radius_m", *POSITION_COLUMNS]


@dataclass(frozen=True)
class Field:
    """The mean of log levels, and their variance split by how far it is shared.

    ``regional`` is common to a whole area, ``local`` fades over ``range_m``, and ``noise`` is a
    station's own.
    """

    mean: float
    regional: float
    local: float
    noise: float
    range_m: float

    def covariance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Between two stacks of places, given as complex numbers of metres east and north."""
        apart = np.sqrt(_squared_distances(a, b))
        return self.regional + self.local * np.exp(apart / -self.range_m)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From each place in ``a`` to each in ``b``. Complex magnitudes would take several times as long."""
    east, north = (
        part(a)[..., :, None] - part(b)[..., None, :] for part in (np.real, np.imag)
    )
    return east * east + north * north


def group_by_station_day(levels: DataFrame) -> DataFrame:
    """One row per station and ``day``, with the ``hours`` that have a ``level`` and their ``log_levels``."""
    listed = F.collect_list(
        F.struct("hour", F.log1p("level").alias("log_level"))
    ).alias("listed")
    days = levels.withColumn("day", epoch_hour_to_day("hour")).repartition(
        "location_id", "day"
    )
    return (
        days.groupBy("location_id", "day")
        .agg(listed)
        .select(
            "location_id",
            "day",
            F.col("listed.hour").alias("hours"),
            F.col("listed.log_level").alias("log_levels"),
        )
    )


def fit_spatial_field(days: DataFrame, stations: DataFrame) -> Field:
    """Fit an exponential variogram to the stations' ``days``, as :func:`station_days` gives them.

    Half the mean squared difference of all pairs in a cell is just the cell's variance. Cells of
    several sizes therefore trace the variogram without a single pair being formed.
    """
    levels = days.select(F.explode("log_levels").alias("log_level"))
    mean, variance = levels.agg(F.avg("log_level"), F.var_pop("log_level")).first()
    axes = to_ecef()

    def cell(scale: Column) -> Column:
        return F.xxhash64(scale, *(F.floor(F.col(axis) / scale) for axis in axes))

    places = stations.filter(has_valid_coordinates()).withColumns(axes)
    places = places.select(
        "location_id", *axes, cell(F.lit(_SCALES_M[-1])).alias("region")
    )
    spread = F.sqrt(2 * sum((F.var_samp(axis) for axis in axes), F.lit(0.0)))
    # One row per doubling of the distance. A region's day is shuffled once for all scales.
    bands = (
        days.join(places, "location_id")
        .repartition(get_task_count(days.sparkSession), "region", "day")
        .withColumn("scale", F.explode(F.lit(list(_SCALES_M))))
        .withColumn("cell", cell(F.col("scale")))
        .select(
            "region",
            "day",
            "cell",
            *axes,
            F.inline(F.arrays_zip("hours", "log_levels")),
        )
        .withColumnsRenamed({"hours": "hour", "log_levels": "log_level"})
        .groupBy("region", "day", "cell", "hour")
        .agg(
            (F.count("*") - 1).alias("weight"),
            spread.alias("apart"),
            F.var_samp("log_level").alias("variance"),
        )
        .filter(F.col("weight") > 0)
        .groupBy(F.floor(F.log2(F.col("apart") + 100)))
        .agg(
            F.sum("weight"),
            F.avg("apart"),
            F.expr("sum(weight * variance) / sum(weight)"),
        )
        .collect()
    )
    return _fit_variogram(
        mean or 0.0, variance or 0.0, np.array(bands, float).reshape(-1, 4)
    )


def _fit_variogram(mean: float, variance: float, bands: np.ndarray) -> Field:
    _, weight, apart, observed = bands.T
    # Without neighbours to learn from, the variance is split evenly.
    noise = variance / 3
    local = variance / 3
    range_m = _RANGES_M[3]
    lowest = np.inf
    for tried in _RANGES_M if len(bands) > 1 else ():
        design = np.column_stack([np.ones_like(apart), 1 - np.exp(-apart / tried)])
        root = np.sqrt(weight)
        parts = np.linalg.lstsq(design * root[:, None], observed * root)[0].clip(
            0, variance
        )
        error = np.average((design @ parts - observed) ** 2, weights=weight)
        if error < lowest:
            (noise, local), range_m, lowest = parts.tolist(), tried, error
    regional = max(variance - noise - local, 0.0)
    return Field(mean, regional, local, max(noise, _MIN_VARIANCE), range_m)


def estimate_pm25_surface(
    gold: DataFrame,
    sensors: DataFrame,
    stations: DataFrame,
    areas: DataFrame,
    rings: int = 2,
    confidence: float = 0.9,
    pooled: bool = True,
) -> DataFrame:
    """Estimate PM2.5 on a lattice over every area, for every hour in which any station measured.

    The lattice is the area's centre and ``rings`` circles around it, numbered by ``point_no``.
    A station at that point would read between ``pm25_low`` and ``pm25_high`` with the given
    ``confidence``. Where ``station_count`` is 0, that is the range of stations in general.

    Without ``pooled``, every station enters the regression at its own position. That is exact, but
    its cost grows with the cube of an area's distinct positions.
    """
    days = materialize(
        group_by_station_day(compute_pm25_levels(gold, sensors, "location_id", "hour")),
        "levels",
    )
    field = fit_spatial_field(days, stations)

    areas = areas.filter(has_valid_coordinates()).select(
        "area_id", *POSITION_COLUMNS, "radius_m"
    )
    lattice = _build_lattice(rings)
    points = _krige(
        _build_tile_days(days, stations, areas), field, lattice, pooled
    ).select(
        "*",
        F.posexplode(F.arrays_zip("means", "deviations")).alias("point_no", "point"),
    )

    def level(sigmas: float) -> Column:
        log_level = F.col("point.means") + sigmas * F.col("point.deviations")
        return F.greatest(F.expm1(log_level), F.lit(0.0))

    east, north = (
        F.lit(part.tolist())[F.col("point_no")] * F.col("radius_m")
        for part in (lattice.real, lattice.imag)
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2)
    return points.withColumns(offset_position(east, north)).select(
        "area_id",
        hour_start("hour").alias("hour_start"),
        "point_no",
        *POSITION_COLUMNS,
        level(0).alias("pm25_estimate"),
        level(-margin).alias("pm25_low"),
        level(margin).alias("pm25_high"),
        "station_count",
    )


def _build_lattice(rings: int) -> np.ndarray:
    """Evenly spread points of the unit disc: its centre, then 6, 12, ... on each ring."""
    around = (
        ring / (rings + 0.5) * np.exp(2j * math.pi * np.arange(6 * ring) / (6 * ring))
        for ring in range(1, rings + 1)
    )
    return np.concatenate([[0j], *around])


def _assign_pooling_cells(places: np.ndarray, points: np.ndarray) -> np.ndarray:
    """A number for the point nearest to each place, and the ring and quadrant around it that it is in."""
    nearest = _squared_distances(places, points).argmin(1)
    offset = places - points[nearest]
    ring = np.log2(1 + np.abs(offset) / _MIN_CELL_SIZE_M).astype(np.int64)
    return ((ring * len(points) + nearest) * 2 + (offset.real < 0)) * 2 + (
        offset.imag < 0
    )


def _assign_tiles(areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The areas with their ``tile`` and ``reach_m``, and for each tile a circle that covers all of those."""
    areas = areas.withColumn(
        "reach_m", F.greatest("radius_m", F.lit(0)).cast("long") + _SEARCH_RADIUS_M
    )
    width = F.greatest(F.pow(4, F.ceil(F.log(4.0, "reach_m"))), F.lit(_TILE_SIZE_M))
    areas = areas.withColumn(
        "tile",
        F.xxhash64(width, *(F.floor(axis / width) for axis in to_ecef().values())),
    )
    centres = areas.groupBy("tile").agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("centre")
    )
    apart = distance_m(
        *map(F.col, [*POSITION_COLUMNS, "centre.latitude", "centre.longitude"])
    )
    circles = (
        areas.join(centres, "tile")
        .groupBy("tile", "centre")
        .agg(F.max(apart + F.col("reach_m") + 1).alias("reach_m"))
    )
    return areas, materialize(circles.select("tile", "centre.*", "reach_m"), "tiles")


def _build_tile_days(
    days: DataFrame, stations: DataFrame, areas: DataFrame
) -> DataFrame:
    """Per ``tile`` and ``day``, its areas with the ``hours`` to estimate, and the stations that may inform them."""
    areas, circles = _assign_tiles(areas)
    places = stations.select(
        "location_id", *POSITION_COLUMNS, F.struct(*POSITION_COLUMNS).alias("place")
    )
    members = join_within_radius(circles, places, "reach_m").select(
        "tile", "location_id", "place.*"
    )
    # The calendar bounds this table.
    calendar = (
        days.select("day", F.explode("hours").alias("hour"))
        .groupBy("day")
        .agg(F.collect_set("hour").alias("hours"))
    )
    return areas.crossJoin(F.broadcast(calendar)).unionByName(
        days.join(members, "location_id").drop("location_id"), allowMissingColumns=True
    )


def _pool_day(rows: pa.Table, lattice: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Pool one day of a tile's stations for each of its areas, which are the ``rows`` with a reach.

    Each area and hour gets the means of its occupied ``cells``. Without a ``lattice``, each position is a cell.
    """
    is_area = rows["reach_m"].is_valid().to_numpy()
    areas = rows.filter(is_area).combine_chunks()
    stations = rows.filter(~is_area)
    hours = np.sort(areas["hours"][0].as_py())
    measured, log_levels = (
        stations[name].combine_chunks() for name in ("hours", "log_levels")
    )
    slots = measured.value_parent_indices().to_numpy(), np.searchsorted(
        hours, measured.flatten().to_numpy()
    )
    present, levels = np.zeros((2, stations.num_rows, len(hours)))
    present[slots], levels[slots] = 1, log_levels.flatten().to_numpy()
    latitudes, longitudes = (stations[name].to_numpy() for name in POSITION_COLUMNS)

    def sums(
        latitude: float, longitude: float, radius_m: float, reach_m: float
    ) -> np.ndarray:
        near, places = _project_within_radius(
            latitude, longitude, reach_m, latitudes, longitudes
        )
        if not len(near):
            return np.zeros((4, 0, len(hours)))
        cell = (
            places
            if lattice is None
            else _assign_pooling_cells(places, radius_m * lattice)
        )
        order = np.argsort(cell, kind="stable")
        near = near[order]
        places = places[order, None]
        cell = cell[order]
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        counted = present[near]
        parts = counted * places.real, counted * places.imag, levels[near], counted
        return np.stack([np.add.reduceat(part, starts) for part in parts])

    for chunk in areas.to_batches(_AREAS_PER_BATCH):
        circles = zip(
            *(
                chunk[name].to_numpy()
                for name in (*POSITION_COLUMNS, "radius_m", "reach_m")
            )
        )
        pooled = [sums(*circle).T for circle in circles]
        counts = np.concatenate([area[..., 3].sum(1) for area in pooled]).astype(
            np.int64
        )
        sizes = np.concatenate(
            [np.count_nonzero(area[..., 3], axis=1) for area in pooled]
        )
        *totals, members = np.concatenate([area[area[..., 3] > 0] for area in pooled]).T
        means = pa.StructArray.from_arrays(
            [*(total / members for total in totals), members], _CELL_MEAN_COLUMNS
        )
        cells = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)).astype(np.int32), means
        )
        batch = chunk.select(_AREA_COLUMNS).take(
            np.arange(chunk.num_rows).repeat(len(hours))
        )
        for name, values in {
            "hour": np.tile(hours, chunk.num_rows),
            "station_count": counts,
        }.items():
            batch = batch.append_column(name, pa.array(values))
        yield batch.append_column("cells", cells)


def _project_within_radius(
    latitude: float,
    longitude: float,
    reach_m: float,
    latitudes: np.ndarray,
    longitudes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Which positions lie within reach of a centre, and their places in metres east and north of it."""
    origin = math.radians(latitude)
    there = np.radians(latitudes)
    turn = np.radians(longitudes - longitude)
    haversine = (
        np.sin(np.radians(latitudes - latitude) / 2) ** 2
        + math.cos(origin) * np.cos(there) * np.sin(turn / 2) ** 2
    )
    near = np.flatnonzero(
        2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine).clip(max=1)) <= reach_m
    )
    there, turn = there[near], turn[near]
    north = np.sin(there) * math.cos(origin) - np.cos(there) * math.sin(
        origin
    ) * np.cos(turn)
    return (
        near,
        EARTH_RADIUS_M * np.cos(there) * np.sin(turn) + 1j * EARTH_RADIUS_M * north,
    )


def _krige(
    tile_days: DataFrame, field: Field, lattice: np.ndarray, pooled: bool
) -> DataFrame:
    """Per area and hour, the ``means`` and ``deviations`` of the log level on the lattice."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pool_day(
            pa.Table.from_batches(batches), lattice if pooled else None
        ):
            targets = batch["radius_m"].to_numpy()[:, None] * lattice
            means, variances = _compute_posterior(field, batch["cells"], targets)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(lattice)
            batch = batch.drop_columns("cells")
            for name, values in {
                "means": means,
                "deviations": np.sqrt(variances),
            }.items():
                batch = batch.append_column(
                    name, pa.ListArray.from_arrays(offsets, values.ravel())
                )
            yield batch

    kept = tile_days.select(*_AREA_COLUMNS).schema.toNullable().toDDL()
    return (
        tile_days.repartition(get_task_count(tile_days.sparkSession), "tile", "day")
        .groupBy("tile", "day")
        .applyInArrow(
            solve,
            f"{kept}, hour long, station_count long, means array<double>, deviations array<double>",
        )
    )


def _compute_posterior(
    field: Field, cells: pa.ListArray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the regressions of a batch, all those with the same number of cells together."""
    sizes = cells.value_lengths().fill_null(0).to_numpy()
    starts = np.cumsum(sizes) - sizes
    east, north, level, stations = (
        part.to_numpy() for part in cells.flatten().flatten()
    )
    means = np.full(targets.shape, field.mean)
    variances = np.full(targets.shape, field.regional + field.local + field.noise)
    for size in np.unique(sizes[sizes > 0]):
        alike = np.flatnonzero(sizes == size)
        for rows in np.array_split(alike, 1 + len(alike) * size**2 // _SOLVE_BUDGET):
            members = starts[rows, None] + np.arange(size)
            places = east[members] + 1j * north[members]
            noise = np.eye(size) * field.noise / stations[members][:, None, :]
            towards = field.covariance(places, targets[rows])
            weights = np.linalg.solve(field.covariance(places, places) + noise, towards)
            means[rows] += np.einsum("rct,rc->rt", weights, level[members] - field.mean)
            variances[rows] -= np.einsum("rct,rct->rt", weights, towards)
    return means, variances
