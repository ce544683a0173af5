"""Tests for model accuracy on held-out data, recovery of known parameters, and degenerate input."""

import math
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.times import hour_start
from sensorlake.models import baselines, forecast, profiles, regression, surface
from sensorlake.operators.levels import compute_pm25_levels
from sensorlake.sources.tables import Tables
from tests.comparison import assert_same_rows, connect
from tests.rows import NAN, parse_utc, create_df, gold, merged, to_sorted_tuples

START_TIME = parse_utc("2024-02-12")


def create_sensor_network(spark, series: dict[int, np.ndarray], monitors=()):
    """Build Gold, sensor and station DataFrames from hourly PM2.5 ``series``.

    Each series gets its own station, and the stations are 100 m apart.
    """
    readings = [
        merged(
            START_TIME + timedelta(hours=hour), float(value), location_id=n, sensor_id=n
        )
        for n, values in series.items()
        for hour, value in enumerate(values)
    ]
    sensors = create_df(spark, schemas.SENSORS, [(n, n, "pm25") for n in series])
    stations = [(n, None, 10 + n * 0.0009, 20.0, 0, n in monitors) for n in series]
    return gold(spark, *readings), sensors, create_df(spark, schemas.STATIONS, stations)


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def reference_sigma_clip(values: list[float]) -> tuple:
    """Compute sigma-clipped statistics in plain Python as a reference."""
    retained, iterations = values, 0
    while len(retained) > 1:
        mean, threshold = statistics.mean(retained), 3 * statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(values),
        len(retained),
        iterations,
        statistics.mean(retained),
        max(retained),
    )


@pytest.mark.parametrize("max_values_per_task", [1, 4, 12, 1_000])
def test_sigma_clipping_matches_reference_across_task_sizes(spark, max_values_per_task):
    rng = np.random.default_rng(1)
    extreme_values = [*rng.normal(1e9, 1, 60), 0, 1e9 + 9, 1e15]
    series = {
        1: rng.lognormal(2, 0.8, 200),
        2: extreme_values,
        3: [0.1] * 30 + [9],
        4: [5.0],
        5: [1, 2, 3],
    }
    readings, *_ = create_sensor_network(spark, series)
    actual = to_sorted_tuples(
        baselines.compute_clipped_baselines(
            readings, max_values_per_task=max_values_per_task
        )
    )
    expected = [
        (n, *reference_sigma_clip([*map(float, values)]))
        for n, values in series.items()
    ]
    assert actual == [pytest.approx(row, rel=1e-12) for row in expected]


def test_calibration_recovers_known_coefficients_and_skips_constant_sensor(spark):
    ground_truth = np.random.default_rng(2).uniform(10, 50, 48)
    series = {
        1: ground_truth,
        2: (ground_truth - 3) / 0.8,
        3: np.full(48, 0.1),
        4: ground_truth[:23],
    }
    readings, sensors, stations = create_sensor_network(spark, series, monitors={1})
    ((*pair, intercept, slope, rmse_before, rmse_after),) = to_sorted_tuples(
        regression.fit_low_cost_calibration(stations, sensors, readings)
    )
    assert pair == [2, 1, 48]
    assert (intercept, slope, rmse_after) == pytest.approx((3, 0.8, 0), abs=1e-6)
    assert rmse_before == pytest.approx(rmse(ground_truth - series[2]))


def test_calibration_corrects_hours_outside_training_data(spark):
    ground_truth = np.random.default_rng(2).uniform(10, 50, 72)
    series = {
        1: ground_truth[:48],
        2: np.append((ground_truth + 3) / 0.8, 0.0),
        3: 60 - ground_truth,
    }
    readings, sensors, stations = create_sensor_network(spark, series, monitors={1})
    calibration = regression.fit_low_cost_calibration(stations, sensors, readings)
    rows = to_sorted_tuples(
        regression.apply_calibration(calibration, readings, sensors)
    )
    assert {(row[0], row[-1]) for row in rows} == {(2, True), (3, False)}
    assert [row[3] for row in rows if row[0] == 2] == pytest.approx(
        [*ground_truth, 0.0]
    )
    assert sum(row[0] == 3 for row in rows) == 72


def test_transit_effect_recovers_known_coefficients_and_skips_singular_fits(spark):
    hourly_boardings = np.random.default_rng(3).integers(0, 200, 60)
    levels = [10.0]
    for boardings in hourly_boardings[1:]:
        levels.append(4 + 0.05 * boardings + 0.6 * levels[-1])
    collinear = np.append(hourly_boardings[1:], 0) * 0.3
    readings, sensors, stations = create_sensor_network(
        spark, {1: levels, 2: collinear, 3: np.full(60, 7.7)}
    )
    stops = create_df(spark, schemas.TRANSIT_STOPS, [(1, None, None, 10.0, 20.0)])
    counts = [
        (1, START_TIME + timedelta(hours=hour), int(n), START_TIME)
        for hour, n in enumerate(hourly_boardings)
    ]
    counts = create_df(spark, schemas.TRANSIT_COUNTS, counts)
    (fit,) = to_sorted_tuples(
        regression.fit_transit_effect(counts, stops, stations, readings, sensors)
    )
    assert fit == pytest.approx((1, 59, 4, 0.05, 0.6, 0), abs=1e-6)


def test_forecast_does_not_leak_current_or_future_values(spark):
    rng = np.random.default_rng(4)
    daily_cycle = 20 + 8 * np.sin(np.arange(120) / 24 * 2 * math.pi)
    series = {n: daily_cycle + rng.normal(0, 1, 120) for n in (1, 2)}
    altered = {
        n: np.append(values[:100], values[100:] * 9) for n, values in series.items()
    }
    train_until = START_TIME + timedelta(hours=96)
    changed_from = START_TIME + timedelta(hours=100)

    def run_forecast(series):
        result = forecast.forecast_next_hour(
            *create_sensor_network(spark, series)[:2], train_until
        )
        unaffected_df = result.filter(F.col("hour_start") <= changed_from)
        return unaffected_df.select("sensor_id", "hour_start", "predicted")

    assert_same_rows(run_forecast(series), run_forecast(altered))


@pytest.mark.parametrize("training_hours", [0, 150])
def test_forecast_handles_empty_or_constant_history(spark, training_hours):
    readings, sensors, _ = create_sensor_network(
        spark, {1: np.zeros(160), 2: [NAN] * 155 + [5, 6, 7]}
    )
    result = forecast.forecast_next_hour(
        readings, sensors, START_TIME + timedelta(hours=training_hours)
    )
    predicted = np.array(to_sorted_tuples(result, "predicted"), float)
    assert len(predicted) == 160 - max(training_hours, 1) + 2
    assert np.isfinite(predicted).all() and predicted.min() >= 0


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_cluster_count_is_reduced_only_with_fewer_distinct_profiles(spark, distinct):
    slope = [(hour - 11.5) / 12 for hour in range(24)]
    distinct_profiles = [
        [1 + 10.0 ** (-3 * n) * offset for offset in slope] for n in range(distinct)
    ]
    profiles_df = create_df(
        spark,
        "location_id bigint, profile array<double>",
        [*enumerate(distinct_profiles * 5)],
    )
    clusters = to_sorted_tuples(profiles.cluster_profiles(profiles_df))
    assert [cluster for _, cluster, _ in clusters] == [*range(distinct)] * 5


def test_surface_predicts_held_out_stations_with_calibrated_intervals(spark, exported):
    tables = Tables(spark, exported)
    is_held_out = F.pmod(F.xxhash64("location_id"), F.lit(4)) == 0
    areas = tables.stations.filter(is_held_out).select(
        F.col("location_id").alias("area_id"),
        *schemas.POSITION_COLUMNS,
        F.lit(2_000).alias("radius_m"),
    )
    train_df = tables.gold.filter(~is_held_out)
    estimates = surface.estimate_pm25_surface(
        train_df, tables.sensors, tables.stations, areas, rings=0
    )
    ground_truth = compute_pm25_levels(
        tables.gold, tables.sensors, "location_id", "hour"
    ).select(
        F.col("location_id").alias("area_id"),
        hour_start("hour").alias("hour_start"),
        "level",
    )
    joined_df = estimates.join(ground_truth, ["area_id", "hour_start"])
    rows = to_sorted_tuples(
        joined_df, "level", "pm25_estimate", "pm25_low", "pm25_high"
    )
    actual, estimate, low, high = np.log1p(rows).T
    assert len(actual) > 3_000
    assert rmse(estimate - actual) < 0.75 * actual.std()
    assert np.mean((low <= actual) & (actual <= high)) == pytest.approx(0.9, abs=0.07)


def test_surface_intervals_are_wider_without_nearby_stations(spark):
    rng = np.random.default_rng(6)
    background_levels = rng.lognormal(3, 0.5, 12)
    tables = create_sensor_network(
        spark, {n: background_levels * rng.lognormal(0, 0.05, 12) for n in range(1, 30)}
    )
    areas = [
        (1, None, 10.01, 20.0, 3_000),
        (2, None, 89.99, 179.9, 25_000),
        (3, None, 99.0, 0.0, 1),
    ]
    estimates = surface.estimate_pm25_surface(
        *tables, create_df(spark, schemas.SEARCH_AREAS, areas)
    )
    summary = estimates.groupBy("area_id").agg(
        F.count("*"), F.max("station_count"), F.avg(F.expr("pm25_high / pm25_low"))
    )
    covered_area, remote_area = to_sorted_tuples(summary)
    assert (covered_area[:3], remote_area[:3]) == ((1, 12 * 19, 29), (2, 12 * 19, 0))
    assert covered_area[3] < remote_area[3] / 2


def test_surface_covers_every_observed_hour_in_every_area(spark):
    readings, sensors, stations = create_sensor_network(
        spark, {n: [10.0 + n, 12.0] for n in range(30)}
    )
    old_timestamp = START_TIME - timedelta(days=300)
    readings = readings.union(
        gold(spark, merged(old_timestamp, 5.0, location_id=1, sensor_id=1))
    )
    areas = [(1, None, 10.01, 20.0, 3_000), (2, None, -40.0, 20.0, 3_000)]
    areas = create_df(spark, schemas.SEARCH_AREAS, areas)
    centres = surface.estimate_pm25_surface(readings, sensors, stations, areas).filter(
        "point_no = 0"
    )
    hours = [old_timestamp, START_TIME, START_TIME + timedelta(hours=1)]
    expected = [(area, hour) for area in (1, 2) for hour in hours]
    assert to_sorted_tuples(centres, "area_id", "hour_start") == expected


def test_surface_preserves_local_detail_in_large_area(spark):
    rng = np.random.default_rng(7)
    tables = create_sensor_network(
        spark, {n: np.exp(1 + n / 10 + rng.normal(0, 0.01, 6)) for n in range(30)}
    )
    areas = create_df(spark, schemas.SEARCH_AREAS, [(1, None, 10.0, 20.0, 25_000)])
    estimates = to_sorted_tuples(
        surface.estimate_pm25_surface(*tables, areas, rings=0), "pm25_estimate"
    )
    assert np.mean(estimates) < math.exp(1.5)


def test_surface_pooling_error_is_small_relative_to_uncertainty(spark):
    rng = np.random.default_rng(8)
    lat_offsets, lon_offsets = rng.uniform(-0.1, 0.1, (2, 500))
    log_levels = (
        3
        + 0.4
        * np.sin(lat_offsets * 40 + np.arange(4)[:, None])
        * np.cos(lon_offsets * 30)
        + rng.normal(0, 0.15, (4, 500))
    )
    readings, sensors, _ = create_sensor_network(
        spark, dict(enumerate(np.expm1(log_levels).T))
    )
    stations = create_df(
        spark,
        schemas.STATIONS,
        [
            (n, None, 10 + lat_offsets[n], 20 + lon_offsets[n], 0, False)
            for n in range(500)
        ],
    )
    areas = create_df(
        spark,
        schemas.SEARCH_AREAS,
        [(1, None, 10.0, 20.0, 10_000), (2, None, 10.05, 20.0, 2_000)],
    )
    columns = "area_id", "hour_start", "point_no", "pm25_estimate", "pm25_high"
    pooled, exact = (
        np.log1p(
            [
                row[3:]
                for row in to_sorted_tuples(
                    surface.estimate_pm25_surface(
                        readings, sensors, stations, areas, pooled=use_pooling
                    ),
                    *columns,
                )
            ]
        )
        for use_pooling in (True, False)
    )
    errors = (pooled - exact) / np.diff(exact)
    assert 0 < rmse(errors) < 0.05 and np.abs(errors).max() < 0.2


def test_forecast_beats_persistence_baseline_with_short_history(spark):
    readings, sensors, _ = create_sensor_network(spark, {1: [30.0, 50.0] * 30})
    result = forecast.forecast_next_hour(
        readings, sensors, START_TIME + timedelta(hours=48)
    )
    actual, previous, predicted = np.array(
        to_sorted_tuples(result, "actual", "previous", "predicted")
    ).T
    assert rmse(predicted - actual) < 0.5 * rmse(previous - actual)
