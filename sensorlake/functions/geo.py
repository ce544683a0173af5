"""Geospatial column expressions, using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth.
EARTH_RADIUS_M = 6_371_008.8


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both in range, which excludes null and NaN."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    hav_lat = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    hav_lon = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    half_chord = F.sqrt(
        hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_lon
    )
    # Rounding can push this just above 1 for antipodal points. Clamp with ``when``, as ``least`` skips nulls.
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def to_ecef() -> dict[str, Column]:
    """Return the row's Earth-centred, Earth-fixed (ECEF) coordinates ``x``, ``y`` and ``z`` in metres.

    A grid over these axes has no discontinuity at the antimeridian and no singularity at the poles.
    """
    lat_rad = F.radians("latitude")
    lon_rad = F.radians("longitude")
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def to_grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the row's ``cell_y`` and ``cell_x`` on a latitude-longitude grid, rounded down."""
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }


def east_north_offsets(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return the ``east`` and ``north`` offsets in metres from the row's position to a nearby point."""
    origin_lat = F.radians("latitude")
    target_lat = F.radians(latitude)
    delta_lon = F.radians(longitude - F.col("longitude"))
    north = F.sin(target_lat) * F.cos(origin_lat) - F.cos(target_lat) * F.sin(
        origin_lat
    ) * F.cos(delta_lon)
    return {
        "east": EARTH_RADIUS_M * F.cos(target_lat) * F.sin(delta_lon),
        "north": EARTH_RADIUS_M * north,
    }


def offset_position(east: Column, north: Column) -> dict[str, Column]:
    """Return the row's position shifted by ``east`` and ``north`` metres."""
    origin_lat = F.radians("latitude")
    radial = EARTH_RADIUS_M * F.cos(origin_lat) - north * F.sin(origin_lat)
    axial = EARTH_RADIUS_M * F.sin(origin_lat) + north * F.cos(origin_lat)
    longitude = F.col("longitude") + F.degrees(F.atan2(east, radial))
    return {
        "latitude": F.degrees(F.atan2(axial, F.hypot(radial, east))),
        "longitude": F.pmod(longitude + 180, F.lit(360.0)) - 180,
    }
