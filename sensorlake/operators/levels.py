"""Pollution levels: usable readings, pollutant lookups and mergeable partial aggregates.

*Totals* are the columns ``readings``, ``value_sum``, ``min_value`` and ``max_value``. They roll
up to any coarser grain, which lets reports pre-aggregate Gold before a shuffle or join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import to_epoch_hour, to_local_epoch_hour, to_utc_date
from sensorlake.functions.values import all_not_null, is_valid_concentration
from sensorlake.operators.joins import fits_broadcast, join_lookups
from sensorlake.schemas import READING_KEY

PM25 = "pm25"

# 1 January 1970 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def filter_usable_readings(gold: DataFrame) -> DataFrame:
    """Keep rows with a complete key and a finite, non-negative value; add ``hour`` and ``reading_date``."""
    is_usable = all_not_null(*READING_KEY) & is_valid_concentration("measurement_value")
    return gold.filter(is_usable).withColumns(
        {
            "hour": to_epoch_hour("utc_timestamp"),
            "reading_date": to_utc_date("utc_timestamp"),
        }
    )


def get_sensor_pollutants(sensors: DataFrame, *pollutants: str) -> DataFrame:
    """Return ``sensor_id`` and ``pollutant`` for sensors that have one, limited to ``pollutants`` if given."""
    condition = (
        F.col("pollutant").isin(*pollutants)
        if pollutants
        else all_not_null("pollutant")
    )
    return sensors.filter(condition).select("sensor_id", "pollutant")


def localize_readings(
    gold: DataFrame, sensor_pollutants: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return usable readings with their ``pollutant``, local ``weekday`` (1 is Monday) and ``local_hour``.

    Readings from stations with no known UTC offset are dropped.
    """
    offsets = stations.filter(all_not_null("utc_offset_min")).select(
        "location_id", "utc_offset_min"
    )
    hour = to_local_epoch_hour("utc_timestamp", "utc_offset_min")
    weekday = F.pmod(F.floor(hour / 24) + _EPOCH_WEEKDAY, F.lit(7)) + 1
    return join_lookups(
        filter_usable_readings(gold), sensor_pollutants, offsets
    ).withColumns(
        {
            "weekday": weekday.cast("int"),
            "local_hour": F.pmod(hour, F.lit(24)).cast("int"),
        }
    )


def to_totals(readings: DataFrame) -> DataFrame:
    """Initialize the totals columns from each individual reading."""
    value = F.col("measurement_value")
    return readings.withColumns(
        {
            "readings": F.lit(1),
            "value_sum": value,
            "min_value": value,
            "max_value": value,
        }
    )


def totals_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge totals."""
    return [
        F.sum("readings").alias("readings"),
        F.sum("value_sum").alias("value_sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to one row per distinct ``keys``."""
    return totals.groupBy(*keys).agg(*totals_aggregates())


def mean_value() -> Column:
    """Return the unweighted mean of the readings summarized by a row of totals."""
    return F.col("value_sum") / F.col("readings")


def with_pollutant(
    readings: DataFrame, sensor_pollutants: DataFrame, *grain: str
) -> DataFrame:
    """Return totals of ``readings`` with their ``pollutant``, ready to merge at ``grain`` or coarser.

    A small lookup table is broadcast to avoid shuffling the readings. A large one requires a
    shuffle join, so the readings are pre-aggregated to one row per sensor and ``grain`` to limit
    skew from hot sensors.
    """
    totals = to_totals(readings)
    if fits_broadcast(sensor_pollutants):
        return totals.join(F.broadcast(sensor_pollutants), "sensor_id")
    sensor_totals = merge_totals(totals, *dict.fromkeys(["sensor_id", *grain]))
    return sensor_totals.join(sensor_pollutants, "sensor_id")


def aggregate_pollutant_totals(
    readings: DataFrame, sensor_pollutants: DataFrame, *grain: str
) -> DataFrame:
    """Return one row of totals per ``pollutant`` and ``grain``."""
    return merge_totals(
        with_pollutant(readings, sensor_pollutants, *grain), "pollutant", *grain
    )


def aggregate_pm25_totals(
    readings: DataFrame, sensors: DataFrame, *grain: str
) -> DataFrame:
    """Return one row of PM2.5 totals per ``grain``."""
    return merge_totals(
        with_pollutant(readings, get_sensor_pollutants(sensors, PM25), *grain), *grain
    )


def compute_pm25_levels(gold: DataFrame, sensors: DataFrame, *grain: str) -> DataFrame:
    """Return the mean of usable PM2.5 readings per ``grain``, as ``level``."""
    totals = aggregate_pm25_totals(filter_usable_readings(gold), sensors, *grain)
    return totals.select(*grain, mean_value().alias("level"))


def compute_sensor_levels(gold: DataFrame) -> DataFrame:
    """Return the mean of usable readings per sensor and ``hour``, as ``level``, regardless of station."""
    by_hour = filter_usable_readings(gold).groupBy("sensor_id", "hour")
    return by_hour.agg(F.avg("measurement_value").alias("level"))
