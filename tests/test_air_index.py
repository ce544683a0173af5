"""Tests for the daily air index against a hand-computed example."""

from datetime import date

from sensorlake import schemas
from sensorlake.reports.pollution import daily_air_index
from tests.rows import parse_utc, create_df, gold, merged, to_sorted_tuples


def test_computes_index_for_day_with_sparse_readings(spark):
    readings = gold(
        spark,
        merged(parse_utc("2024-01-02 00:00"), 20.0),
        merged(parse_utc("2024-01-02 03:00"), 40.0),
        merged(parse_utc("2024-01-02 03:00"), 50.0, sensor_id=12),
    )
    sensors = create_df(spark, schemas.SENSORS, [(11, 1, "pm25"), (12, 1, "o3")])
    pollutants = create_df(
        spark, schemas.POLLUTANTS, [("pm25", "µg/m³", 25.0), ("o3", "µg/m³", 100.0)]
    )
    expected = (1, date(2024, 1, 2), "pm25", 120.0, 2, 2, "poor")
    assert to_sorted_tuples(daily_air_index(readings, sensors, pollutants)) == [
        expected
    ]
