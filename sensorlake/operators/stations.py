"""Selection of the stations to poll."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import EARTH_RADIUS_M, distance_m, has_valid_coordinates
from sensorlake.operators.nearest import find_k_nearest
from sensorlake.operators.spatial import join_within_radius
from sensorlake.schemas import POSITION_COLUMNS


@dataclass(frozen=True)
class StationSearch:
    """Station search parameters: centre, radius and maximum number of stations to poll."""

    # Defaults to five stations within 25 km of the city centre.
    latitude: float = -22.9068
    longitude: float = -43.1729
    radius_m: float = 25_000
    station_limit: int = 5


def stations_within_radius(
    stations: DataFrame, search: StationSearch = StationSearch()
) -> DataFrame:
    """Return the stations within the search radius (inclusive), with their ``distance_m``."""
    # The distance predicate cannot be pushed down to the scan, but a bounding latitude range can.
    latitude_delta = math.degrees((search.radius_m + 1) / EARTH_RADIUS_M)
    centre = F.lit(search.latitude), F.lit(search.longitude)
    return (
        stations.filter(has_valid_coordinates())
        .filter(
            F.col("latitude").between(
                search.latitude - latitude_delta, search.latitude + latitude_delta
            )
        )
        .select(
            "location_id",
            *POSITION_COLUMNS,
            distance_m(*centre, *map(F.col, POSITION_COLUMNS)).alias("distance_m"),
        )
        .filter(F.col("distance_m") <= search.radius_m)
    )


def select_nearest_stations(
    stations: DataFrame, search: StationSearch = StationSearch()
) -> DataFrame:
    """Return the ids of the ``station_limit`` nearest stations in range, breaking ties by lowest id."""
    sorted_stations = stations_within_radius(stations, search).sort(
        "distance_m", "location_id"
    )
    return sorted_stations.limit(search.station_limit).select("location_id")


def stations_in_areas(areas: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``area_id``, ``location_id`` and ``distance_m`` for every station in a search area."""
    pairs = join_within_radius(
        areas.select("area_id", *POSITION_COLUMNS, "radius_m"),
        stations.select("location_id", *POSITION_COLUMNS),
        "radius_m",
    )
    return pairs.select("area_id", "location_id", "distance_m")


def nearest_stations_per_area(
    areas: DataFrame, stations: DataFrame, limit: int = StationSearch.station_limit
) -> DataFrame:
    """Return each area's ``limit`` nearest stations, ranked by ``seq_no``, breaking ties by lowest id."""
    nearest_df = find_k_nearest(
        areas, stations, "area_id", "location_id", "radius_m", limit
    )
    return nearest_df.select("area_id", "seq_no", "location_id", "distance_m")
