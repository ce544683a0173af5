"""Compare each query that has an exact, deterministic result with its DuckDB reference SQL."""

import pytest

from sensorlake.queries import (
    places,
    places_sql,
    quality,
    sensors,
)
from tests.comparison import assert_matches_sql


def test_assert_matches_sql_detects_mismatch(spark, exported):
    reference_sql = places_sql.STATIONS_WITHIN_RADIUS
    perturbed_sql = (
        f"SELECT * REPLACE (distance_m + 0.001 AS distance_m) FROM ({reference_sql})"
    )
    with pytest.raises(AssertionError, match="distance_m"):
        assert_matches_sql(
            places.stations_within_radius(spark, exported), perturbed_sql, exported
        )
