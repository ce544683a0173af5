"""Pollution reports by station and pollutant: daily levels, episodes, rankings and hourly profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import hour_start
from sensorlake.functions.values import CHANGE_TOLERANCE
from sensorlake.operators.joins import join_lookups
from sensorlake.operators.levels import (
    localize_readings,
    mean_value,
    totals_aggregates,
    get_sensor_pollutants,
    aggregate_pollutant_totals,
    filter_usable_readings,
    with_pollutant,
)
from sensorlake.operators.ordering import compute_cumulative_counts, median
from sensorlake.operators.peers import add_peer_percentile
from sensorlake.operators.ranking import first_per_key, top_per_key
from sensorlake.operators.runs import merge_spans

MATRIX_POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co")

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def period_label() -> Column:
    """Return ``reading_date`` as a string, or "all" for a subtotal across all dates."""
    return F.coalesce(F.col("reading_date").cast("string"), F.lit("all")).alias(
        "period_label"
    )


def daily_station_aggregates(gold: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute totals, ``mean_value`` and ``hours_covered`` per station, pollutant and UTC date."""
    grain = ["location_id", "reading_date"]
    totals = with_pollutant(
        filter_usable_readings(gold), get_sensor_pollutants(sensors), *grain, "hour"
    )
    # Count hours with a bitmask, which merges like a sum; a distinct count would shuffle twice.
    hours_covered = F.bit_count(
        F.bit_or(F.expr("shiftleft(1, cast(pmod(hour, 24) as int))"))
    )
    return (
        totals.groupBy("pollutant", *grain)
        .agg(*totals_aggregates(), hours_covered.alias("hours_covered"))
        .withColumn("mean_value", mean_value())
    )


def daily_station_summary(
    gold: DataFrame, sensors: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Summarize levels, coverage and limit exceedance per station, pollutant and date."""
    return (
        daily_station_aggregates(gold, sensors)
        .join(pollutants, "pollutant", "left")
        .select(
            "location_id",
            "pollutant",
            "reading_date",
            "readings",
            "hours_covered",
            "min_value",
            "max_value",
            "mean_value",
            (F.col("mean_value") > F.col("daily_limit")).alias("above_limit"),
        )
    )


def daily_air_index(
    gold: DataFrame, sensors: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Compute each station's daily air index: its worst pollutant's mean as a percentage of the limit.

    Normalizing by the limit makes pollutants with different units comparable. ``pollutant_count``
    reports how many had both a limit and data, since more pollutants can only raise the index.
    ``hours_covered`` counts the hours with data for the worst one, for filtering out low-coverage days.
    """
    grain = ["location_id", "reading_date"]
    percent_of_limit = 100 * F.col("mean_value") / F.col("daily_limit")
    pollutant_indices = (
        daily_station_aggregates(gold, sensors)
        .join(pollutants.filter(F.col("daily_limit") > 0), "pollutant")
        .withColumnRenamed("pollutant", "worst_pollutant")
        .select(
            *grain,
            "worst_pollutant",
            percent_of_limit.alias("air_index"),
            "hours_covered",
        )
    )
    # Round so that floating-point summation order cannot affect tie-breaking or the band.
    index = F.round("air_index", 6)
    band = (
        F.when(index <= 50, "good")
        .when(index <= 100, "fair")
        .when(index <= 200, "poor")
    )
    worst = first_per_key(
        pollutant_indices,
        grain,
        [-index, "worst_pollutant"],
        count_as="pollutant_count",
    )
    return worst.withColumn("band", band.otherwise("very_poor"))


def pollution_episodes(
    gold: DataFrame, sensors: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Find runs of consecutive dates on which a station's mean exceeded the pollutant's limit."""
    epoch_day = F.unix_date("reading_date")
    exceedances = daily_station_summary(gold, sensors, pollutants).filter("above_limit")
    episodes = merge_spans(
        exceedances.withColumns({"start": epoch_day, "end": epoch_day}),
        ["location_id", "pollutant"],
        max_gap=1,
        peak_mean=F.max("mean_value"),
    )
    return episodes.select(
        "location_id",
        "pollutant",
        F.date_from_unix_date("start").alias("first_date"),
        F.date_from_unix_date("end").alias("last_date"),
        (F.col("end") - F.col("start") + 1).alias("day_count"),
        "peak_mean",
    )


def worst_stations_per_day(
    gold: DataFrame,
    sensors: DataFrame,
    stations: DataFrame,
    top_n: int = 10,
    min_hours: int = 12,
) -> DataFrame:
    """Rank the ``top_n`` most polluted stations per pollutant and date, requiring ``min_hours`` of data."""
    eligible = daily_station_aggregates(gold, sensors).filter(
        F.col("hours_covered") >= min_hours
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    order_by = [F.round("mean_value", 6).desc(), "location_id"]
    worst = top_per_key(eligible, ["pollutant", "reading_date"], order_by, top_n)
    return worst.join(stations, "location_id", "left").select(
        "pollutant",
        "reading_date",
        "seq_no",
        "location_id",
        "station_name",
        "mean_value",
    )


def hourly_pollutant_matrix(gold: DataFrame, sensors: DataFrame) -> DataFrame:
    """Pivot hourly means to one row per station and hour, with one column per pollutant."""
    sensor_pollutants = get_sensor_pollutants(sensors, *MATRIX_POLLUTANTS)
    totals = with_pollutant(
        filter_usable_readings(gold), sensor_pollutants, "location_id", "hour"
    )

    def pollutant_mean(pollutant: str) -> Column:
        value_sum, reading_count = (
            F.sum(F.when(F.col("pollutant") == pollutant, F.col(name)))
            for name in ("value_sum", "readings")
        )
        return (value_sum / reading_count).alias(pollutant)

    by_station_hour = totals.groupBy(
        "location_id", hour_start("hour").alias("hour_start")
    )
    return by_station_hour.agg(*map(pollutant_mean, MATRIX_POLLUTANTS))


def local_hour_profile(
    gold: DataFrame, sensors: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute each pollutant's mean and exact median by local weekday and hour."""
    grain = ["pollutant", "weekday", "local_hour"]
    value_col = "measurement_value"
    readings = localize_readings(gold, get_sensor_pollutants(sensors), stations)
    means = readings.groupBy(*grain).agg(
        F.count("*").alias("readings"),
        F.count_distinct("location_id").alias("station_count"),
        F.avg(value_col).alias("mean_value"),
    )
    grouped_counts = compute_cumulative_counts(readings, grain, value_col).groupBy(
        *grain
    )
    return means.join(
        grouped_counts.agg(median(value_col).alias("median_value")), grain
    )


def value_quantiles(gold: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the approximate median, 95th and 99th percentiles per pollutant, by date and overall.

    Tasks shuffle fixed-size sketches instead of values, so skew toward one pollutant is not a problem.
    """
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        "measurement_value", [*quantiles.values()], _QUANTILE_ACCURACY
    )
    return (
        join_lookups(filter_usable_readings(gold), get_sensor_pollutants(sensors))
        .groupingSets(
            [["pollutant", "reading_date"], ["pollutant"]], "pollutant", "reading_date"
        )
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
        .select(
            "pollutant",
            period_label(),
            "readings",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def background_and_local_excess(
    gold: DataFrame,
    sensors: DataFrame,
    stations: DataFrame,
    radius_m: float = 25_000,
    percentile: int = 25,
) -> DataFrame:
    """Split each station's hourly means into regional background and local excess.

    ``background`` is a low percentile of the other stations' means within the radius, since no
    local intervention could reduce pollution below that. ``local_excess`` is the station's mean minus
    the background, floored at 0. Both are null where ``peer_count`` is 0.
    """
    totals = aggregate_pollutant_totals(
        filter_usable_readings(gold),
        get_sensor_pollutants(sensors),
        "location_id",
        "hour",
    )
    means = totals.select(
        "location_id", "pollutant", "hour", mean_value().alias("hour_mean")
    )
    excess = F.col("hour_mean") - F.col("peer_value")
    return add_peer_percentile(
        means, stations, ["pollutant"], "hour_mean", radius_m, percentile
    ).select(
        "location_id",
        "pollutant",
        hour_start("hour").alias("hour_start"),
        "hour_mean",
        "peer_count",
        F.col("peer_value").alias("background"),
        F.when(excess < CHANGE_TOLERANCE, 0.0).otherwise(excess).alias("local_excess"),
    )
