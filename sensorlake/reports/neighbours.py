"""Reports on neighbouring stations: site clustering and pairwise agreement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import HOURS_PER_WEEK
from sensorlake.functions.values import all_not_null, safe_correlation
from sensorlake.operators.levels import compute_pm25_levels
from sensorlake.operators.linkage import cluster_single_linkage
from sensorlake.operators.spatial import join_within_radius
from sensorlake.schemas import POSITION_COLUMNS
from sensorlake.sources.scratch import materialize

NEIGHBOUR_RADIUS_M = 2_000


def station_sites(
    stations: DataFrame, link_distance_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Assign stations to sites by single-linkage clustering within ``link_distance_m``."""
    clusters = cluster_single_linkage(stations, "location_id", link_distance_m)
    return clusters.withColumnsRenamed(
        {"cluster_id": "site_id", "cluster_size": "site_size"}
    )


def neighbour_agreement(
    stations: DataFrame,
    gold: DataFrame,
    sensors: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    min_hours: int = 24,
) -> DataFrame:
    """Compare hourly PM2.5 for each pair of neighbouring stations over their shared hours.

    Returns one row per pair. Stations with fewer than ``min_hours`` hours are filtered out before
    the spatial join. Series are joined as weekly arrays, then exploded and partially aggregated
    in the same task.
    """
    weekly_levels = materialize(
        _pack_levels_by_week(compute_pm25_levels(gold, sensors, "location_id", "hour")),
        "weeks",
    )
    station_hours = weekly_levels.groupBy("location_id").agg(
        F.sum("hours").alias("hours")
    )
    station_hours = station_hours.filter(F.col("hours") >= min_hours)
    eligible_stations = stations.join(station_hours, "location_id", "left_semi")

    def select_positions(side: str) -> DataFrame:
        return eligible_stations.select(
            F.col("location_id").alias(f"location_{side}"), *POSITION_COLUMNS
        )

    def select_series(side: str) -> DataFrame:
        renames = {"location_id": f"location_{side}", "levels": side}
        return weekly_levels.drop("hours").withColumnsRenamed(renames)

    return (
        join_within_radius(select_positions("a"), select_positions("b"), radius_m)
        .filter(F.col("location_a") < F.col("location_b"))
        .join(select_series("a"), "location_a")
        .join(select_series("b"), ["location_b", "week"])
        .select(
            "location_a", "location_b", "distance_m", F.inline(F.arrays_zip("a", "b"))
        )
        .filter(all_not_null("a", "b"))
        .groupBy("location_a", "location_b", "distance_m")
        .agg(
            F.count("*").alias("shared_hours"),
            safe_correlation("a", "b").alias("correlation"),
            F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_diff"),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )


def _pack_levels_by_week(levels: DataFrame) -> DataFrame:
    """Collect an hourly ``levels`` array per station and ``week``, with nulls for missing hours."""
    hour_of_week = F.pmod("hour", F.lit(HOURS_PER_WEEK)).cast("int")
    level_by_hour = F.map_from_entries(F.collect_list(F.struct(hour_of_week, "level")))
    week_hours = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))
    # Wrap the map in a single-element array so it is built once rather than once per hour.
    dense_levels = F.transform(
        F.array(level_by_hour),
        lambda lookup: F.transform(
            week_hours, lambda hour: F.try_element_at(lookup, hour)
        ),
    )
    return levels.groupBy(
        "location_id", F.floor(F.col("hour") / HOURS_PER_WEEK).alias("week")
    ).agg(F.count("*").alias("hours"), dense_levels[0].alias("levels"))
