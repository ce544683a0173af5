"""Cluster stations by their daily PM2.5 profile, such as rush-hour or evening peaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.values import is_finite
from sensorlake.models.kmeans import kmeans
from sensorlake.operators.levels import PM25, localize_readings, get_sensor_pollutants
from sensorlake.operators.ordering import compute_cumulative_counts, median
from sensorlake.sources.scratch import materialize


def build_daily_profiles(
    gold: DataFrame, sensors: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build each station's ``profile``: its 24 medians by local hour, normalized by their mean."""
    group_cols = ["location_id", "local_hour"]
    value_col = "measurement_value"
    readings = localize_readings(gold, get_sensor_pollutants(sensors, PM25), stations)
    medians = (
        compute_cumulative_counts(readings, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(median(value_col).alias("median"))
    )
    medians_by_hour = F.sort_array(F.collect_list(F.struct("local_hour", "median")))[
        "median"
    ]
    return (
        medians.groupBy("location_id")
        .agg(medians_by_hour.alias("medians"), F.avg("median").alias("mean"))
        .filter((F.size("medians") == 24) & (F.col("mean") > 0) & is_finite("mean"))
        .select(
            "location_id",
            F.transform("medians", lambda m: m / F.col("mean")).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each station's k-means ``cluster_id`` and its ``distance`` from the cluster mean."""
    return kmeans(
        materialize(profiles, "profiles"), "location_id", "profile", num_clusters
    )
