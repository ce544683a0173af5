"""Exact percentiles of the values measured by each station's neighbors in the same hour.

Station pairs are never shuffled. A station's values are replicated to the grid cells its radius
overlaps (at most eight), and each cell computes the percentiles for its own stations in batches. Values
are shuffled as one row per day. Cells with more stations process fewer days per group, down to one.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import EARTH_RADIUS_M, to_ecef, has_valid_coordinates
from sensorlake.functions.times import epoch_hour_to_day
from sensorlake.session import get_task_count

_CELL_KEY = ["cell_x", "cell_y", "cell_z"]
# Target number of values per group, which determines how many days a cell processes at once.
_GROUP_VALUES = 20_000
# Number of (position, peer, hour) combinations held in memory per batch.
_BLOCK = 2_000_000


def add_peer_percentile(
    hourly: DataFrame,
    stations: DataFrame,
    keys: Sequence[str],
    value: str,
    radius_m: float,
    percent: int,
) -> DataFrame:
    """Add ``peer_count`` and ``peer_value``, the nearest-rank ``percent`` percentile of the peers' values.

    ``hourly`` has one ``value`` per ``location_id``, ``keys`` and ``hour``. Peers are the other
    ``stations`` within the radius that have a value for the same keys and hour. A station that is
    missing from ``stations``, or has no valid coordinates, has no peers and a null ``peer_value``.
    """
    group_cols = [*_CELL_KEY, *keys, "period"]
    list_cols = [name for name in hourly.columns if name not in ("location_id", *keys)]
    daily = (
        hourly.repartition("location_id")
        .groupBy("location_id", *keys, epoch_hour_to_day("hour").alias("_day"))
        .agg(F.collect_list(F.struct(*list_cols)).alias("_rows"))
        .select(
            "location_id",
            *keys,
            "_day",
            *(F.col("_rows")[name].alias(name) for name in list_cols),
        )
    )
    replicated = daily.join(
        _replicate_to_neighbor_cells(stations, radius_m), "location_id", "left"
    )
    # Rows without coordinates have no peers, but share this path so that ``hourly`` is computed only once.
    period = F.coalesce(F.floor(F.col("_day") / F.col("days")), F.col("location_id"))
    chord = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    columns = hourly.columns
    schema = f"{hourly.schema.toNullable().toDDL()}, peer_count long, peer_value double"
    return (
        replicated.withColumn("period", period)
        .repartition(get_task_count(hourly.sparkSession), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(
            lambda rows: _compute_peer_stats(
                columns, value, chord, percent, _explode_list_columns(rows, list_cols)
            ),
            schema,
        )
    )


def _replicate_to_neighbor_cells(stations: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each station to its ``home`` cell and the non-empty cells in range, adding the cell's ``days``."""
    padded_radius_m, axes = radius_m + 1, to_ecef()
    rows = stations.filter(has_valid_coordinates()).select(
        "location_id", *(axis.alias(name) for name, axis in axes.items())
    )
    is_home = F.lit(True)
    for axis, cell_col in zip(axes, _CELL_KEY):
        min_cell, home_cell, max_cell = (
            F.floor((F.col(axis) + sign * padded_radius_m) / (2 * padded_radius_m))
            for sign in (-1, 0, 1)
        )
        rows = rows.withColumn(cell_col, F.explode(F.sequence(min_cell, max_cell)))
        is_home = is_home & (F.col(cell_col) == home_cell)
    rows = rows.withColumn("home", is_home)
    days = F.ceil(_GROUP_VALUES / (24 * F.count("*")))
    cells = rows.groupBy(*_CELL_KEY).agg(
        days.alias("days"), F.max("home").alias("inhabited")
    )
    return rows.join(cells.filter("inhabited").drop("inhabited"), _CELL_KEY)


def _explode_list_columns(days: pa.Table, list_cols: list[str]) -> pa.Table:
    """Explode the parallel list columns ``list_cols`` to one row per element."""
    rows = days.drop_columns(list_cols).take(
        pc.list_parent_indices(days["hour"].combine_chunks())
    )
    for name in list_cols:
        rows = rows.append_column(name, pc.list_flatten(days[name]))
    return rows


def _compute_peer_stats(
    columns: list[str], value: str, chord: float, percent: int, rows: pa.Table
) -> pa.Table:
    home_row_idx = np.flatnonzero(rows["home"].fill_null(True).to_numpy())
    counts = np.zeros(len(home_row_idx), np.int64)
    percentiles = np.zeros(len(home_row_idx))
    if len(home_row_idx) and not rows["home"].null_count:
        counts, percentiles = _compute_peer_percentiles(
            rows, rows[value].to_numpy(), home_row_idx, chord, percent
        )
    home_rows = rows.select(columns).take(home_row_idx)
    return pa.table(
        [*home_rows.columns, counts, pa.array(percentiles, mask=counts == 0)],
        [*columns, "peer_count", "peer_value"],
    )


def _compute_peer_percentiles(
    rows: pa.Table,
    values: np.ndarray,
    home_row_idx: np.ndarray,
    chord: float,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the peer count and percentile for each row in ``home_row_idx``.

    Ranks are computed per distinct position with the station itself included, so that co-located
    stations share one computation.
    """
    _, first_row_idx, station_idx = np.unique(
        rows["location_id"].to_numpy(), return_index=True, return_inverse=True
    )
    hours, hour_idx = np.unique(rows["hour"].to_numpy(), return_inverse=True)
    coords = np.column_stack([rows[axis].to_numpy()[first_row_idx] for axis in "xyz"])
    value_matrix = np.full((len(hours), len(coords)), np.nan)
    value_matrix[hour_idx, station_idx] = values
    sort_idx = np.argsort(value_matrix)
    value_matrix = np.take_along_axis(value_matrix, sort_idx, 1)

    home_stations, home_station_idx = np.unique(
        station_idx[home_row_idx], return_inverse=True
    )
    positions, position_idx = np.unique(
        coords[home_stations], axis=0, return_inverse=True
    )
    batch_results = []
    for batch in np.array_split(
        positions, min(len(positions), 1 + len(positions) * value_matrix.size // _BLOCK)
    ):
        in_radius = np.linalg.norm(batch[:, None] - coords, axis=2) <= chord
        cumulative_counts = np.cumsum(
            in_radius[:, sort_idx] & ~np.isnan(value_matrix), axis=2, dtype=np.int32
        )
        peer_counts = cumulative_counts[:, :, -1:].astype(np.int64) - 1
        rank = np.maximum(-(-peer_counts * percent // 100), 1)
        batch_results.append(
            [
                peer_counts[:, :, 0],
                (cumulative_counts >= rank).argmax(2),
                (cumulative_counts > rank).argmax(2),
            ]
        )
    hour_idx = hour_idx[home_row_idx]
    counts, rank_idx, next_rank_idx = np.concatenate(batch_results, axis=1)[
        :, position_idx[home_station_idx], hour_idx
    ]
    # Exclude the station's own value: if it is at or below the target rank, use the next rank instead.
    return (
        counts,
        value_matrix[
            hour_idx,
            np.where(
                values[home_row_idx] <= value_matrix[hour_idx, rank_idx],
                next_rank_idx,
                rank_idx,
            ),
        ],
    )
