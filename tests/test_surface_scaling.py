"""Tests for the surface model's shuffle volume when areas and stations are densely clustered."""

from datetime import timedelta

from sensorlake import schemas
from sensorlake.models.surface import estimate_pm25_surface
from tests.rows import parse_utc, create_df, gold, merged
from tests.test_scaling import get_shuffle_row_counts


def test_area_station_pairs_are_not_shuffled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    station_ids = range(60)
    area_ids = range(20)
    hours = [parse_utc("2024-01-01") + timedelta(hours=n) for n in range(24)]
    readings_df = gold(
        spark,
        *(
            merged(hour, 5.0 + n, location_id=n, sensor_id=n)
            for n in station_ids
            for hour in hours
        ),
    )
    sensors_df = create_df(
        spark, schemas.SENSORS, [(n, n, "pm25") for n in station_ids]
    )
    stations_df = create_df(
        spark,
        schemas.STATIONS,
        [(n, None, 10 + n / 1e3, 20.0, 0, False) for n in station_ids],
    )
    areas_df = create_df(
        spark,
        schemas.SEARCH_AREAS,
        [(n, None, 10.03, 20 + n / 1e3, 3_000) for n in area_ids],
    )
    surface_df = estimate_pm25_surface(
        readings_df, sensors_df, stations_df, areas_df, rings=0
    )
    assert [row.station_count for row in surface_df.collect()] == [
        len(station_ids)
    ] * len(area_ids) * len(hours)
    assert max(
        get_shuffle_row_counts(surface_df._jdf.queryExecution().executedPlan())
    ) <= 4 * (len(station_ids) + len(area_ids))
