"""Tests for distance joins, single-linkage clustering and connected components against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.functions.geo import EARTH_RADIUS_M, offset_position, east_north_offsets
from sensorlake.operators import peers
from sensorlake.operators.components import connected_components
from sensorlake.operators.linkage import cluster_single_linkage
from sensorlake.operators.nearest import find_candidate_pairs, find_k_nearest
from sensorlake.operators.spatial import (
    sum_hourly_within_radius,
    join_nearest,
    join_within_radius,
)
from tests.rows import NAN, create_df, to_sorted_tuples

POINTS_SCHEMA = "id bigint, latitude double, longitude double"
DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)
INVALID_POINTS = [(-1, None, 0.0), (-2, NAN, NAN), (-3, 90.5, 0.0), (-4, 0.0, -180.5)]


def generate_points(count: int, seed: int) -> list[tuple]:
    """Generate random points near both poles, across the antimeridian and at mid-latitude."""
    rng = random.Random(seed)

    def random_position() -> tuple[float, float]:
        lat_offset = rng.uniform(-0.04, 0.04)
        lon_offset = rng.uniform(-0.04, 0.04)
        polar_position = rng.choice([-1, 1]) * (90 - abs(lat_offset)), rng.uniform(
            -180, 180
        )
        return rng.choice(
            [
                polar_position,
                (lat_offset, (lon_offset + 360) % 360 - 180),
                (48 + lat_offset, 11 + lon_offset),
            ]
        )

    positions = [random_position() for _ in range(count)]
    return [
        (point_id, *position)
        for point_id, position in enumerate(positions + positions[:10])
    ]


def pairwise_distances(left: list[tuple], right: list[tuple]) -> np.ndarray:
    """Return the great-circle distance matrix in metres, computed from chord lengths."""

    def to_unit_vectors(points: list[tuple]) -> np.ndarray:
        _, lat, lon = np.radians(np.array(points, float)).T
        xyz = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
        return np.stack(xyz, 1)

    chords = np.linalg.norm(
        to_unit_vectors(left)[:, None] - to_unit_vectors(right), axis=2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chords / 2, 1))


def reference_connected_components(nodes: list[int], edges) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_radius_join_matches_brute_force(spark):
    centres = generate_points(60, seed=1)
    points = generate_points(200, seed=2)
    radii = [
        [-5, 0, 300, 2_000, 25_000, 21_000_000][centre_id % 6]
        for centre_id, *_ in centres
    ]
    circles = [
        (*centre, radius)
        for centre, radius in zip(centres + INVALID_POINTS, radii + [10**7] * 4)
    ]
    pairs_df = join_within_radius(
        create_df(spark, f"{POINTS_SCHEMA}, radius int", circles).withColumnRenamed(
            "id", "centre"
        ),
        create_df(spark, POINTS_SCHEMA, points + INVALID_POINTS),
        "radius",
    )
    distances = pairwise_distances(centres, points)
    actual = to_sorted_tuples(pairs_df, "centre", "id", "distance_m")
    assert [pair[:2] for pair in actual] == [
        *zip(*np.nonzero(distances <= np.array(radii)[:, None]))
    ]
    expected_distances = [
        distances[centre_id, point_id] for centre_id, point_id, _ in actual
    ]
    assert [distance for *_, distance in actual] == pytest.approx(
        expected_distances, abs=0.5
    )


def test_radius_join_spreads_dense_cell_across_partitions_without_losing_pairs(
    spark, many_tasks
):
    rng = random.Random(8)
    dense_points = [
        (n, rng.uniform(48, 48.001), rng.uniform(11, 11.001)) for n in range(4_000)
    ]
    centres_df = create_df(spark, POINTS_SCHEMA, dense_points).withColumnRenamed(
        "id", "centre"
    )
    pairs_df = join_within_radius(
        centres_df, create_df(spark, POINTS_SCHEMA, dense_points[:50]), 1_000
    )
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            pairs_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes)
        == pairs_df.select("centre", "id").distinct().count()
        == 4_000 * 50
    )
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_nearest_join_counts_colocated_points_and_breaks_ties_by_lowest_id(spark):
    centres = generate_points(60, seed=3)
    points = generate_points(60, seed=4)
    nearest_df = join_nearest(
        create_df(spark, POINTS_SCHEMA, centres + INVALID_POINTS).withColumnRenamed(
            "id", "centre"
        ),
        create_df(spark, POINTS_SCHEMA, points + INVALID_POINTS),
        "id",
        1_500,
    )
    expected = [(centre_id, None, 0) for centre_id, *_ in sorted(INVALID_POINTS)]
    for centre_id, distances in enumerate(pairwise_distances(centres, points)):
        neighbour_count = (distances <= 1_500).sum()
        expected.append(
            (
                centre_id,
                distances.argmin() if neighbour_count else None,
                neighbour_count,
            )
        )
    assert to_sorted_tuples(nearest_df, "centre", "id", "in_reach") == expected


def test_east_north_offsets_round_trip(spark):
    origins_df = create_df(spark, POINTS_SCHEMA, generate_points(30, seed=5))
    destination = offset_position(F.lit(3_000.0), F.lit(-4_000.0))
    for east, north in to_sorted_tuples(
        origins_df.select(*east_north_offsets(*destination.values()).values()).toDF(
            "e", "n"
        )
    ):
        assert (east, north) == pytest.approx((3_000, -4_000), abs=0.01)


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    nodes = random.Random(6).sample(range(-(2**40), 2**40), 700)
    edges = [
        *zip(nodes[:500], nodes[1:500]),
        *((nodes[500], leaf) for leaf in nodes[501:600]),
    ]
    edges += [
        *zip(nodes[600::2], nodes[601::2]),
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    labels = dict(
        to_sorted_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
    )
    assert reference_connected_components(
        nodes, labels.items()
    ) == reference_connected_components(nodes, edges)
    assert len(set(labels.values())) == 52


def generate_collinear_clusters(gaps_m: list[float]) -> list[tuple]:
    """Generate a line of 40-point rings, 600 m in diameter, whose nearest points are ``gaps_m`` apart."""
    positions, centre = [], 0.0
    for gap in [*gaps_m, 0]:
        for angle in np.linspace(0, 2 * math.pi, 40, endpoint=False) + math.pi / 4:
            positions.append(
                (centre + 300 * math.sin(angle), centre + 300 * math.cos(angle))
            )
        centre += (gap + 600) / math.sqrt(2)
    return [
        (point_id, y * DEGREES_PER_METRE, x * DEGREES_PER_METRE)
        for point_id, (y, x) in enumerate(positions)
    ]


@pytest.mark.parametrize(
    "points, link_m, max_comparisons",
    [
        (generate_points(150, seed=7), 900, 1_024),
        (generate_collinear_clusters([1_999.5, 2_000.5, 1_999.5, 2_100]), 2_000, 4),
    ],
    ids=["scattered", "crowds that only just touch or miss"],
)
def test_single_linkage_clusters_match_brute_force(
    spark, points, link_m, max_comparisons
):
    ids = [point_id for point_id, *_ in INVALID_POINTS + points]
    labels = reference_connected_components(
        ids, zip(*np.nonzero(pairwise_distances(points, points) <= link_m))
    )
    sizes = Counter(labels.values())
    clusters_df = cluster_single_linkage(
        create_df(spark, POINTS_SCHEMA, points + INVALID_POINTS),
        "id",
        link_m,
        max_comparisons,
    )
    assert to_sorted_tuples(clusters_df) == sorted(
        (point_id, labels[point_id], sizes[labels[point_id]]) for point_id in ids
    )


def test_hourly_sums_match_radius_join_across_week_boundaries(spark):
    points_df = create_df(
        spark, POINTS_SCHEMA, [*generate_points(60, 5), *INVALID_POINTS]
    )
    hour_col = F.explode(F.lit([-169, -1, 0, 167, 168])).alias("hour")
    hourly_df = (
        points_df.select("id", hour_col)
        .filter("(id + hour) % 3 <> 0")
        .withColumn("amount", F.col("id") + 1)
    )
    pairs_df = join_within_radius(
        points_df.drop("id").distinct(), points_df, 2_000
    ).join(hourly_df, "id")
    expected = to_sorted_tuples(
        pairs_df.groupBy("latitude", "longitude", "hour").agg(F.sum("amount"))
    )
    assert (
        expected
        and to_sorted_tuples(
            sum_hourly_within_radius(points_df, points_df, hourly_df, "id", 2_000)
        )
        == expected
    )


def test_k_nearest_matches_brute_force(spark):
    centres, points = generate_points(80, seed=3), generate_points(600, seed=4)
    points += [(1_000 + n, *points[0][1:]) for n in range(30)]
    radii = [
        [-5, 0, 300, 2_000, 25_000, 21_000_000][centre_id % 6]
        for centre_id, *_ in centres
    ]
    centres, radii = [*centres, (999, -40.0, 100.0)], [*radii, 21_000_000]
    circles = [
        (*centre, radius)
        for centre, radius in zip(centres + INVALID_POINTS, radii + [10**7] * 4)
    ]
    circles = create_df(
        spark, f"{POINTS_SCHEMA}, radius int", circles
    ).withColumnRenamed("id", "centre")
    nearest_df = find_k_nearest(
        circles,
        create_df(spark, POINTS_SCHEMA, points + INVALID_POINTS),
        "centre",
        "id",
        "radius",
        4,
        crowd=10,
    )
    expected = [
        (centre_id, rank, point_id)
        for (centre_id, *_), radius, distances in zip(
            centres, radii, pairwise_distances(centres, points)
        )
        for rank, (distance, point_id) in enumerate(
            sorted(zip(distances, (n for n, *_ in points)))[:4], 1
        )
        if distance <= radius
    ]
    assert to_sorted_tuples(nearest_df, "centre", "seq_no", "id") == expected


def test_candidate_pairs_are_pruned_in_and_around_dense_cluster(spark):
    def generate_points_in_square(count: int, degrees: float):
        coordinate_exprs = (
            f"{origin} + (xxhash64(id, {origin}, {count}) % 1e9) * {degrees / 1e9:e}"
            for origin in (10, 20)
        )
        return (
            spark.range(count)
            .selectExpr("id", *coordinate_exprs)
            .toDF("id", "latitude", "longitude")
        )

    centres_df = generate_points_in_square(300, 0.002).union(
        generate_points_in_square(301, 0.1).withColumn("id", F.col("id") + 300)
    )
    centres_df = centres_df.selectExpr(
        "id AS centre", "latitude", "longitude", "25000 AS radius"
    )
    pairs_df = find_candidate_pairs(
        centres_df,
        generate_points_in_square(60_000, 0.002),
        "centre",
        "id",
        "radius",
        5,
        crowd=100,
    )
    candidate_counts = [
        count for _, count in to_sorted_tuples(pairs_df.groupBy("centre").count())
    ]
    assert (
        len(candidate_counts) == 601
        and min(candidate_counts) >= 5
        and np.mean(candidate_counts) < 60_000 / 30
    )


@pytest.mark.parametrize("percent, group_values", [(25, 20_000), (100, 100)])
def test_peer_percentiles_match_brute_force(spark, monkeypatch, percent, group_values):
    monkeypatch.setattr(peers, "_GROUP_VALUES", group_values)
    monkeypatch.setattr(peers, "_BLOCK", 500)
    stations = generate_points(150, seed=5)
    rng = random.Random(0)
    values = {
        (station, hour): rng.randrange(9) / 2
        for station in range(-6, 160)
        for hour in range(-2, 3)
        if rng.random() < 0.7
    }
    within_radius = pairwise_distances(stations, stations) <= 1_500
    expected = []
    for station, hour in sorted(values):
        peer_values = sorted(
            v
            for (peer, peer_hour), v in values.items()
            if peer_hour == hour
            and peer != station
            and min(peer, station) >= 0
            and within_radius[station, peer]
        )
        expected.append(
            (
                station,
                hour,
                len(peer_values),
                (
                    peer_values[math.ceil(len(peer_values) * percent / 100) - 1]
                    if peer_values
                    else None
                ),
            )
        )
    hourly_df = create_df(
        spark,
        "location_id long, hour long, value double",
        [(*key, v) for key, v in values.items()],
    )
    stations_df = create_df(
        spark, POINTS_SCHEMA, stations + INVALID_POINTS
    ).withColumnRenamed("id", "location_id")
    result_df = peers.add_peer_percentile(
        hourly_df, stations_df, [], "value", 1_500, percent
    )
    assert (
        to_sorted_tuples(result_df, "location_id", "hour", "peer_count", "peer_value")
        == expected
    )
