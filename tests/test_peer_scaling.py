"""Test how many rows peer percentiles shuffle to a station's neighbouring grid cells."""

from sensorlake.operators.peers import add_peer_percentile
from tests.test_scaling import get_shuffle_row_counts


def test_values_are_shuffled_to_neighbouring_cells_as_one_row_per_day(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    num_stations, num_hours = 100, 96
    stations_df = spark.range(num_stations).selectExpr(
        "id AS location_id", "10 + id / 100 AS latitude", "20d AS longitude"
    )
    hourly_df = stations_df.selectExpr(
        "location_id",
        f"explode(sequence(-24L, {num_hours - 25}L)) AS hour",
        "latitude AS value",
    )
    result_df = add_peer_percentile(hourly_df, stations_df, [], "value", 25_000, 25)
    first_station_rows = [
        (row.hour, row.peer_count, row.peer_value)
        for row in result_df.collect()
        if row.location_id == 0
    ]
    assert sorted(first_station_rows) == [
        (hour, 22, 10 + 6 / 100) for hour in range(-24, num_hours - 24)
    ]
    assert (
        sum(get_shuffle_row_counts(result_df._jdf.queryExecution().executedPlan()))
        < 1.5 * num_stations * num_hours
    )
