"""Tests for selection-based trend estimation against a brute-force, all-pairs reference."""

from datetime import timedelta

import numpy as np
import pytest

from sensorlake import schemas
from sensorlake.models import trends
from tests.rows import parse_utc, create_df, gold, merged, to_sorted_tuples

SERIES_GENERATORS = {
    "noisy": lambda days, rng: 50 + days / 40 + rng.normal(0, 5, len(days)),
    "few values": lambda days, rng: rng.integers(0, 4, len(days)) - days // 150 + 9.0,
    "straight": lambda days, rng: 1000 - 0.1 * days,
    "constant": lambda days, rng: np.full(len(days), 0.3),
    "constant but for rounding": lambda days, rng: 0.3
    + np.sort(rng.random(len(days))) * 1e-10,
    "spiky": lambda days, rng: np.where(
        rng.random(len(days)) < 0.2, 1e200, days * 0.25
    ),
}


def reference_slope_and_tau(
    days: np.ndarray, levels: np.ndarray
) -> tuple[float, float]:
    i, j = np.triu_indices(len(days), 1)
    diffs = levels[j] - levels[i]
    diffs[np.abs(diffs) <= 1e-9] = 0
    return np.median(diffs / (days[j] - days[i])), (
        (diffs > 0).sum() - (diffs < 0).sum()
    ) / len(diffs)


@pytest.mark.parametrize("shape", SERIES_GENERATORS)
@pytest.mark.parametrize("budget", [1, 64, trends.PAIR_BUDGET])
def test_slope_and_tau_match_brute_force(shape, budget):
    for size in (2, 3, 4, 17, 64, 65, 402):
        rng = np.random.default_rng(size)
        days = np.sort(rng.choice(2 * size, size, replace=False))
        levels = SERIES_GENERATORS[shape](days, rng)
        assert trends.fit_trend(days, levels, budget) == pytest.approx(
            reference_slope_and_tau(days, levels), rel=1e-12, abs=0
        )


@pytest.mark.parametrize("shape", SERIES_GENERATORS)
def test_confidence_bounds_match_brute_force(shape):
    for size in (1, 2, 4, 5, 17, 120):
        days = np.arange(size) * 3
        levels = SERIES_GENERATORS[shape](days, np.random.default_rng(size))
        actual, expected = (
            np.array(trends.assess_trend(days, levels, 1.96, budget), float)
            for budget in (8, 10**6)
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_mann_kendall_matches_worked_example_with_tie():
    # Of 15 pairs, 13 are concordant and 1 is discordant. The tie-corrected variance is (6 * 5 * 17 - 2 * 1 * 9) / 18.
    stats = trends.assess_trend(np.arange(6), np.array([1.0, 3, 3, 5, 4, 9]), 1.96)
    assert stats == pytest.approx((4 / 3, 0, 2, 11 / (492 / 18) ** 0.5))


def test_confidence_interval_coverage_and_false_positive_rate_are_nominal():
    days = np.arange(40)
    noise_samples = np.random.default_rng(0).standard_t(2, (1_000, 40))
    bounds = np.array(
        [
            trends.assess_trend(days, 0.3 * days + noise, 1.96)[1:3]
            for noise in noise_samples
        ]
    )
    assert 0.93 < np.mean((bounds[:, 0] <= 0.3) & (bounds[:, 1] >= 0.3)) < 0.97
    assert (
        0.03
        < np.mean(
            [
                abs(trends.assess_trend(days, noise, 1.96)[3]) > 1.96
                for noise in noise_samples
            ]
        )
        < 0.07
    )


def test_long_series_evaluates_small_fraction_of_pairs(monkeypatch):
    original_slopes, pair_counts = trends._slopes, []
    monkeypatch.setattr(
        trends,
        "_slopes",
        lambda *args: pair_counts.append(len(args[2])) or original_slopes(*args),
    )
    days = np.arange(15_000)
    slope, _ = trends.fit_trend(
        days, SERIES_GENERATORS["noisy"](days, np.random.default_rng(0))
    )
    assert (
        slope == pytest.approx(1 / 40, rel=0.01)
        and sum(pair_counts) < len(days) ** 2 / 2 / 300
    )


def test_multi_year_trend_is_robust_to_outliers_and_gaps(spark):
    start = parse_utc("2021-01-01 23:30")
    days = [day for day in range(1_100) if not 300 < day < 500]
    levels = [5_000.0 if day % 17 == 0 else 200 - day / 8 for day in days]
    rows = [
        merged(start + timedelta(day), level + offset)
        for day, level in zip(days, levels)
        for offset in (-1, 1, -9, 700)
    ]
    rows += [
        merged(start, sensor_id=12),
        merged(start, -999.0),
        merged(start + timedelta(1), sensor_id=13),
    ]
    sensors_df = create_df(
        spark, schemas.SENSORS, [(11, 1, "pm25"), (12, 1, "no2"), (13, 1, None)]
    )
    single_day_trend, multi_year_trend = to_sorted_tuples(
        trends.fit_pollution_trends(gold(spark, *rows), sensors_df)
    )
    assert single_day_trend == (1, "no2", 1, None, None)
    assert multi_year_trend == (
        1,
        "pm25",
        len(days),
        -0.125,
        pytest.approx(reference_slope_and_tau(np.array(days), np.array(levels))[1]),
    )


def test_change_point_detection_locates_step_and_distinguishes_drift_and_noise(spark):
    start = parse_utc("2023-01-01")
    days = np.array([day for day in range(120) if not 20 < day < 30])
    noise = np.random.default_rng(0).normal(0, 1, len(days)) + np.where(
        days == 5, 900, 0
    )
    series_by_station = {
        1: np.where(days < 70, 40, 20) + noise,
        2: 20 + days / 4 + noise,
        3: 20 + noise,
        4: np.full(len(days), 7.0),
        5: [7.0],
    }
    rows = [
        merged(start + timedelta(int(day)), float(level), location_id=station_id)
        for station_id, levels in series_by_station.items()
        for day, level in zip(days, levels)
    ]
    change_points_df = trends.detect_change_points(
        gold(spark, *rows), create_df(spark, schemas.SENSORS, [(11, 1, "pm25")])
    )
    actual = to_sorted_tuples(
        change_points_df,
        "location_id",
        "shape",
        "break_date",
        "level_before",
        "level_after",
        "p_value",
    )
    step, drift, noisy, constant, single_day = (row[1:] for row in actual)
    assert step[:2] == ("step", (start + timedelta(70)).date()) and step[
        2:4
    ] == pytest.approx((40, 20), abs=0.5)
    assert (drift[0], noisy[0]) == ("drift", "unclear")
    assert constant == ("unclear", (start + timedelta(1)).date(), 7, 7, 1)
    assert single_day == ("unclear", None, 7, None, None)
