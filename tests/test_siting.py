"""Tests for new station site selection against a sequential greedy reference."""

import random

import pytest

from sensorlake import schemas
from sensorlake.models import siting
from sensorlake.operators.ridership import CATCHMENT_RADIUS_M
from tests.rows import NAN, parse_utc, create_df, to_sorted_tuples
from tests.test_spatial_operators import pairwise_distances, generate_points

DEMAND_SCHEMA = "stop_id bigint, latitude double, longitude double, boardings bigint"


def reference_greedy_selection(
    candidates: list[tuple], demand: list[tuple]
) -> list[tuple]:
    """Run greedy set cover in plain Python and return the sites in selection order."""
    within_radius = (
        pairwise_distances(candidates, [stop[:3] for stop in demand])
        <= CATCHMENT_RADIUS_M
    )
    coverage = {
        site: set(row.nonzero()[0]) for site, row in zip(candidates, within_radius)
    }
    uncovered, selected = set(range(len(demand))), []
    while uncovered:
        gains = {
            site: sum(demand[i][3] for i in coverage[site] & uncovered)
            for site in coverage
        }
        best_site = min(gains, key=lambda site: (-gains[site], site))
        selected.append(
            (*best_site, len(coverage[best_site] & uncovered), gains[best_site])
        )
        uncovered -= coverage[best_site]
    return selected


def assert_matches_greedy_reference(sites_df, demand_df) -> None:
    expected = reference_greedy_selection(
        to_sorted_tuples(siting.get_candidate_sites(demand_df)),
        to_sorted_tuples(demand_df),
    )
    assert (
        sorted(to_sorted_tuples(sites_df), key=lambda site: (-site[4], site[0]))
        == expected
    )


def test_sites_match_reference_with_ties_at_poles_and_antimeridian(spark, many_tasks):
    rng = random.Random(5)
    demand_df = create_df(
        spark,
        DEMAND_SCHEMA,
        [(*stop, rng.choice([1, 1, 2, 5])) for stop in generate_points(240, 6)],
    )
    assert_matches_greedy_reference(siting.propose_sites(demand_df), demand_df)


def test_uncovered_stops_have_valid_coordinates_boardings_and_no_nearby_station(spark):
    hour = parse_utc("2024-03-01")
    stop_latitudes = {1: 10.0, 2: 10.008, 3: 10.01, 4: 11.0, 5: NAN, 6: 12.0}
    stops = [
        (stop_id, None, None, latitude, 0.0)
        for stop_id, latitude in stop_latitudes.items()
    ]
    stops = create_df(spark, schemas.TRANSIT_STOPS, stops)
    boardings = [(1, 5), (2, 5), (3, 2), (3, 7), (3, -1), (4, 0), (5, 5), (9, 5)]
    counts_df = create_df(
        spark,
        schemas.TRANSIT_COUNTS,
        [(stop_id, hour, count, hour) for stop_id, count in boardings],
    )
    stations_df = create_df(spark, schemas.STATIONS, [(1, None, 10.0, 0.0, 0, True)])
    assert to_sorted_tuples(
        siting.find_uncovered_stops(counts_df, stops, stations_df)
    ) == [(3, 10.01, 0.0, 7)]


def test_low_ridership_stop_can_be_best_site(spark):
    collinear_stops = [(1, 0, 100), (2, 200, 1), (3, 1_140, 90)]
    demand = [
        (stop_id, offset_m / 111_195, 0.0, boardings)
        for stop_id, offset_m, boardings in collinear_stops
    ]
    sites_df = siting.propose_sites(create_df(spark, DEMAND_SCHEMA, demand))
    assert to_sorted_tuples(sites_df, "stop_id", "covered_boardings") == [(2, 191)]
