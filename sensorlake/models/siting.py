"""Select sites for new stations to maximise coverage of currently uncovered passengers.

Uses greedy maximum coverage: repeatedly select the site that covers the most uncovered boardings.
A site that ranks first for every stop it covers cannot be outranked later, so all such sites are
selected in the same iteration. The result is the same as selecting them sequentially.

Site-stop pairs are aggregated in the task that generates them. Only sites and stops are materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import has_valid_coordinates
from sensorlake.operators.readings import union_batches
from sensorlake.operators.ridership import CATCHMENT_RADIUS_M, compute_hourly_boardings
from sensorlake.operators.spatial import join_nearest, join_within_radius
from sensorlake.schemas import POSITION_COLUMNS
from sensorlake.sources.scratch import materialize


def find_uncovered_stops(
    counts: DataFrame,
    stops: DataFrame,
    stations: DataFrame,
    radius_m: float = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """Return stops with passengers but no station within ``radius_m``, with their total ``boardings``."""
    stop_totals = (
        compute_hourly_boardings(counts)
        .groupBy("stop_id")
        .agg(F.sum("boardings").alias("boardings"))
    )
    return (
        join_nearest(
            stops.filter(has_valid_coordinates()), stations, "location_id", radius_m
        )
        .filter(F.col("in_reach") == 0)
        .join(stop_totals.filter(F.col("boardings") > 0), "stop_id")
        .select("stop_id", *POSITION_COLUMNS, "boardings")
    )


def get_candidate_sites(demand: DataFrame) -> DataFrame:
    """Deduplicate stops by position, using the lowest ``stop_id`` at each position as ``site_id``."""
    sites = demand.groupBy(*POSITION_COLUMNS).agg(F.min("stop_id").alias("site_id"))
    return sites.select("site_id", *POSITION_COLUMNS)


def propose_sites(demand: DataFrame, radius_m: float = CATCHMENT_RADIUS_M) -> DataFrame:
    """Select stops as station sites so that every stop in ``demand`` is covered.

    Each covered stop is attributed to exactly one site. To limit the number of stations, take the
    top sites by ``covered_boardings``, which matches the greedy selection order.
    """
    demand = materialize(demand, "demand")
    sites = get_candidate_sites(demand)
    selected_batches = []
    while not (selected_batches and demand.isEmpty()):
        sites = materialize(_with_coverage_gains(sites, demand, radius_m), "sites")
        assignments = materialize(
            _assign_stops_to_sites(sites, demand, radius_m), "choices"
        )
        assignment_counts = assignments.groupBy("site_id").agg(
            F.count("*").alias("covered_stops")
        )
        selected_batches.append(
            sites.join(assignment_counts, ["site_id", "covered_stops"], "left_semi")
        )
        demand = assignments.join(selected_batches[-1], "site_id", "left_anti").drop(
            "site_id"
        )
    selected_sites = union_batches(*selected_batches).withColumnRenamed(
        "site_id", "stop_id"
    )
    return selected_sites.select(
        "stop_id", *POSITION_COLUMNS, "covered_stops", "covered_boardings"
    )


def _with_coverage_gains(
    sites: DataFrame, demand: DataFrame, radius_m: float
) -> DataFrame:
    """Return the ``sites`` that cover any remaining ``demand``, with their stop and boarding totals."""
    site_stop_pairs = join_within_radius(
        sites.select("site_id", *POSITION_COLUMNS), demand, radius_m
    )
    return site_stop_pairs.groupBy("site_id", *POSITION_COLUMNS).agg(
        F.count("*").alias("covered_stops"),
        F.sum("boardings").alias("covered_boardings"),
    )


def _assign_stops_to_sites(
    sites: DataFrame, demand: DataFrame, radius_m: float
) -> DataFrame:
    """Assign each stop to the site in range with the most covered boardings, breaking ties by lowest id."""
    best_site_id = F.min(F.struct(-F.col("covered_boardings"), "site_id"))["site_id"]
    return (
        join_within_radius(demand, sites, radius_m)
        .groupBy(*demand.columns)
        .agg(best_site_id.alias("site_id"))
    )
