"""Tests for reports, using small datasets with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from sensorlake import schemas
from sensorlake.reports import maps, neighbours, series, transit
from tests.rows import NAN, parse_utc, bronze, create_df, gold, merged, to_sorted_tuples

MIDNIGHT = parse_utc("2024-03-01")


def hour(offset: float):
    return MIDNIGHT + timedelta(hours=offset)


def create_pm25_stations(spark, latitudes: dict[int, float]):
    """Create stations on the prime meridian, each with a PM2.5 sensor that shares its ID."""
    station_rows = [
        {"location_id": i, "latitude": lat, "longitude": 0.0}
        for i, lat in latitudes.items()
    ]
    sensor_rows = [(i, i, "pm25") for i in latitudes]
    return create_df(spark, schemas.STATIONS, station_rows), create_df(
        spark, schemas.SENSORS, sensor_rows
    )


def test_gap_fill_interpolates_five_hour_gap_but_not_six_hour_gap(spark):
    values_by_hour = {0: 4.0, 0.5: 8.0, 3: -1.0, 4: NAN, 6: 18.0, 13: 1.0}
    filled_df = series.hourly_gap_fill(
        gold(spark, *(merged(hour(h), v) for h, v in values_by_hour.items()))
    )
    expected_linear_rows = [
        (hour(h), pytest.approx(6.0 + 2 * h), 0 < h < 6) for h in range(7)
    ]
    assert to_sorted_tuples(filled_df, "hour_start", "hour_value", "filled") == [
        *expected_linear_rows,
        (hour(13), 1.0, False),
    ]


def test_hotspot_regions_connect_diagonal_cells_and_exclude_cells_at_limit(spark):
    cell_values = [
        (-1, 0, 30.0),
        (0, -1, 10.0),
        (0, -1, 70.0),
        (0, 1, 20.0),
        (0, 2, 21.0),
    ]
    readings = [
        merged(MIDNIGHT, value, latitude=(y + 0.5) / 32, longitude=(x + 0.5) / 32)
        for y, x, value in cell_values
    ]
    sensors_df = create_df(spark, schemas.SENSORS, [(11, 1, "pm25")])
    limits_df = create_df(spark, schemas.POLLUTANTS, [("pm25", "µg/m³", 20.0)])
    regions_df = maps.hotspot_regions(gold(spark, *readings), sensors_df, limits_df)
    assert to_sorted_tuples(
        regions_df, "cell_y", "cell_x", "cells", "readings", "peak_mean"
    ) == [
        (-1, 0, 2, 3, 40.0),
        (0, 2, 1, 1, 21.0),
    ]


def test_boardings_join_latest_reading_from_nearest_station_within_three_hours(spark):
    stations_df, sensors_df = create_pm25_stations(spark, {1: 0.001, 2: 0.01})
    stops_df = create_df(spark, schemas.TRANSIT_STOPS, [(5, "Square", "bus", 0.0, 0.0)])
    boarding_counts = [
        (5, 1, 3),
        (5, 1, 9),
        (5, 2, -1),
        (5, 4, 0),
        (5, 5, 2),
        (6, 1, 7),
    ]
    counts_df = create_df(
        spark,
        schemas.TRANSIT_COUNTS,
        [(s, hour(h), b, hour(9)) for s, h, b in boarding_counts],
    )
    readings = [(1, 0, 1.0), (1, 1, 8.0), (1, 1, 6.0), (2, 5, 99.0)]
    gold_df = gold(
        spark, *(merged(hour(h), v, location_id=s, sensor_id=s) for s, h, v in readings)
    )
    result_df = transit.boardings_with_latest_reading(
        counts_df, stops_df, stations_df, gold_df, sensors_df
    )
    assert to_sorted_tuples(
        result_df,
        "stop_id",
        "hour_start",
        "boardings",
        "location_id",
        "reading_time",
        "pm25",
    ) == [
        (5, hour(1), 9, 1, hour(1), 6.0),
        (5, hour(4), 0, 1, hour(1), 6.0),
        (5, hour(5), 2, 1, None, None),
        (6, hour(1), 7, None, None, None),
    ]


def test_neighbour_agreement_compares_shared_hours_across_weeks(spark):
    stations_df, sensors_df = create_pm25_stations(
        spark, {1: 0.0, 2: 0.01, 3: 0.0, 4: 0.1}
    )
    values_by_station = {
        1: {0: 1.0, 200: 2.0, 400: 3.0, 401: 50.0},
        2: {0: 6.0, 1: 50.0, 200: 4.0, 400: 2.0},
        3: {0: 5.0, 400: 5.0, 401: 5.0},
        4: {0: 1.0, 200: 2.0, 400: 3.0},
    }
    readings = [
        merged(hour(h), value, location_id=station_id, sensor_id=station_id)
        for station_id, values_by_hour in values_by_station.items()
        for h, value in values_by_hour.items()
    ]
    pairs_df = neighbours.neighbour_agreement(
        stations_df, gold(spark, *readings), sensors_df, min_hours=3
    )
    assert to_sorted_tuples(
        pairs_df,
        "location_a",
        "location_b",
        "shared_hours",
        "correlation",
        "mean_abs_diff",
    ) == [
        (1, 2, 3, pytest.approx(-1.0), pytest.approx(8 / 3)),
        (1, 3, 3, None, pytest.approx(17.0)),
    ]
