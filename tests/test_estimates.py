"""Tests that sketches and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.queries import places, pollution, sensors
from sensorlake.queries.common_sql import GOLD, HAS_VALID_POSITION, MEASURED
from sensorlake.reports.sensors import active_sensors, daily_sensor_sketches
from tests.comparison import connect
from tests.rows import to_sorted_tuples


@pytest.fixture(params=["exported", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_sensor_counts_are_within_tolerance(spark, folder):
    exact = connect(folder).sql(f"""
        WITH {GOLD}, seen AS (
          SELECT utc_timestamp::DATE AS day, sensor_id FROM gold
          WHERE utc_timestamp IS NOT NULL AND sensor_id IS NOT NULL
        )
        SELECT day, count(*), count(DISTINCT sensor_id),
          (SELECT count(DISTINCT sensor_id) FROM seen w WHERE w.day BETWEEN d.day - 6 AND d.day)
        FROM seen d GROUP BY day ORDER BY day
    """)
    estimated = to_sorted_tuples(sensors.approx_unique_sensors(spark, folder))
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_sensor_counts_are_within_tolerance_at_high_cardinality(spark):
    day = F.col("id") % 8
    readings_df = spark.range(800_000).select(
        (F.floor(F.col("id") / 8) + day * 10_000).alias("sensor_id"),
        F.timestamp_seconds(day * 86_400).alias("utc_timestamp"),
    )
    for day_index, (_, _, daily, weekly) in enumerate(
        to_sorted_tuples(active_sensors(daily_sensor_sketches(readings_df)))
    ):
        assert (daily, weekly) == pytest.approx(
            (100_000, 100_000 + min(day_index, 6) * 10_000), rel=0.05
        )


def test_approx_quantiles_are_within_rank_error(spark, folder):
    groups = connect(folder).sql(f"""
        WITH {MEASURED}
        SELECT pollutant, coalesce(reading_date::VARCHAR, 'all'),
          list(measurement_value ORDER BY measurement_value)
        FROM measured GROUP BY pollutant, ROLLUP (reading_date) ORDER BY 1, 2
    """)
    estimated = to_sorted_tuples(pollution.approx_value_quantiles(spark, folder))
    for actual, (*group_key, values) in zip(estimated, groups.fetchall(), strict=True):
        assert actual[:3] == (*group_key, len(values))
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[3:]):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) <= quantile + 0.005
                and upper_rank / len(values) >= quantile - 0.005
            )


def test_map_sample_is_capped_per_cell_without_time_bias(spark, folder):
    points_by_cell = defaultdict(list)
    points = connect(folder).sql(f"""
        SELECT floor(latitude * 8), floor(longitude * 8), epoch_us(utc_timestamp), sensor_id
        FROM gold_readings WHERE utc_timestamp IS NOT NULL AND {HAS_VALID_POSITION} ORDER BY 3
    """)
    for cell_y, cell_x, *point in points.fetchall():
        points_by_cell[cell_y, cell_x].append(tuple(point))
    sample_df = places.map_point_sample(spark, folder).withColumn(
        "at", F.unix_micros("utc_timestamp")
    )
    samples_by_cell = defaultdict(list)
    for cell_y, cell_x, *row in to_sorted_tuples(
        sample_df, *sample_df.columns[:4], "at", "sensor_id"
    ):
        samples_by_cell[cell_y, cell_x].append(row)

    assert samples_by_cell.keys() == points_by_cell.keys()
    early_count_deviation = 0.0
    for cell, rows in samples_by_cell.items():
        point_count, median_ts = (
            len(points_by_cell[cell]),
            points_by_cell[cell][len(points_by_cell[cell]) // 2][0],
        )
        assert [row[:2] for row in rows] == [
            [n + 1, point_count] for n in range(min(point_count, 50))
        ]
        assert Counter(tuple(row[2:]) for row in rows) <= Counter(points_by_cell[cell])
        early_fraction = (
            sum(ts < median_ts for ts, _ in points_by_cell[cell]) / point_count
        )
        early_count_deviation += sum(
            (row[2] < median_ts) - early_fraction for row in rows
        )
    assert abs(early_count_deviation) <= 2.5 * math.sqrt(
        sum(map(len, samples_by_cell.values()))
    )
