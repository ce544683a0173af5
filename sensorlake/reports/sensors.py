"""Sensor health reports: position history, reporting gaps, stuck values and outliers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import has_valid_coordinates
from sensorlake.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    to_epoch_hour,
    timestamp_literal,
    to_epoch_period,
    to_utc_date,
)
from sensorlake.functions.values import MAD_TO_SIGMA, all_not_null, is_finite
from sensorlake.operators.joins import join_lookups
from sensorlake.operators.levels import filter_usable_readings
from sensorlake.operators.ordering import compute_cumulative_counts, median
from sensorlake.operators.runs import find_constant_runs, merge_spans
from sensorlake.schemas import POSITION_COLUMNS, READING_KEY
from sensorlake.sources.scratch import materialize

# 2^14 buckets give a standard error of 0.8% with a sketch of about 8 KB.
_HLL_LG_CONFIG_K = 14


def position_history(gold: DataFrame) -> DataFrame:
    """Build each sensor's position history (SCD Type 2). The current row has a null ``valid_to``."""
    positions = (
        gold.filter(
            all_not_null("sensor_id", "utc_timestamp") & has_valid_coordinates()
        )
        .groupBy("sensor_id", "utc_timestamp")
        .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("position"))
    )
    return find_constant_runs(
        positions, ["sensor_id"], "utc_timestamp", "position"
    ).select(
        "sensor_id",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        "position.*",
        "instants",
    )


def stuck_runs(gold: DataFrame, min_run_length: int = 6) -> DataFrame:
    """Find runs of at least ``min_run_length`` readings with an identical finite value."""
    sensor_keys = ["location_id", "sensor_id"]
    readings = (
        gold.filter(all_not_null(*READING_KEY) & is_finite("measurement_value"))
        .groupBy(*READING_KEY)
        .agg(F.min("measurement_value").alias("measurement_value"))
    )
    runs = find_constant_runs(
        readings, sensor_keys, "utc_timestamp", "measurement_value", min_run_length
    )
    return runs.select(
        *sensor_keys, "run_start", "run_end", "instants", "measurement_value"
    )


def reporting_gaps(gold: DataFrame, max_gap_s: int = 3 * SECONDS_PER_HOUR) -> DataFrame:
    """Find gaps longer than ``max_gap_s`` between a sensor's consecutive readings.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    readings are needed, regardless of the sampling rate.
    """
    sensor_keys = ["location_id", "sensor_id"]
    buckets = (
        gold.filter(all_not_null(*READING_KEY))
        .groupBy(
            *sensor_keys, to_epoch_period("utc_timestamp", max_gap_s).alias("slot")
        )
        .agg(
            F.min("utc_timestamp").alias("gap_end"),
            F.max("utc_timestamp").alias("last"),
        )
        .withColumn(
            "gap_start",
            F.lag("last").over(Window.partitionBy(*sensor_keys).orderBy("slot")),
        )
        .withColumn("micros", F.unix_micros("gap_end") - F.unix_micros("gap_start"))
    )
    gap_seconds = F.unix_seconds(F.timestamp_micros("micros"))
    return buckets.filter(F.col("micros") > max_gap_s * MICROS_PER_SECOND).select(
        *sensor_keys, "gap_start", "gap_end", gap_seconds.alias("gap_seconds")
    )


def backfill_requests(gold: DataFrame) -> DataFrame:
    """Merge each station's overlapping reporting gaps into time ranges to backfill.

    History is requested per station, so one request covers the ``gaps`` of all its sensors.
    """
    gaps = reporting_gaps(gold).withColumns(
        {"start": F.unix_micros("gap_start"), "end": F.unix_micros("gap_end")}
    )
    # Gaps that start in the same hour overlap, so pre-aggregate to at most one span per station and hour.
    spans = gaps.groupBy("location_id", to_epoch_hour("gap_start")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.count("*").alias("gaps"),
    )
    return merge_spans(spans, ["location_id"], max_gap=0, gaps=F.sum("gaps")).select(
        "location_id",
        F.timestamp_micros("start").alias("request_from"),
        F.timestamp_micros("end").alias("request_to"),
        "gaps",
    )


def freshness(sensors: DataFrame, gold: DataFrame, check_time: datetime) -> DataFrame:
    """Report each catalogued sensor's last reading time, freshness and active hours in the past week."""
    day_ago, week_ago = (
        timestamp_literal(check_time - timedelta(days=days)) for days in (1, 7)
    )
    recent_hour = F.when(
        F.col("utc_timestamp") >= week_ago, to_epoch_hour("utc_timestamp")
    )
    activity = (
        gold.filter(F.col("utc_timestamp") < timestamp_literal(check_time))
        .groupBy("sensor_id")
        .agg(
            F.max("utc_timestamp").alias("last_reading"),
            F.count_distinct(recent_hour).alias("hours"),
        )
    )
    last_reading = F.col("last_reading")
    status = (
        F.when(last_reading.isNull(), "never")
        .when(last_reading >= day_ago, "fresh")
        .when(last_reading >= week_ago, "stale")
        .otherwise("dead")
    )
    return sensors.join(activity, "sensor_id", "left").select(
        "sensor_id",
        "location_id",
        "last_reading",
        status.alias("freshness"),
        F.coalesce("hours", F.lit(0)).cast("int").alias("hours_last_week"),
    )


def spike_outliers(
    gold: DataFrame, threshold: float = 6, min_readings: int = 24
) -> DataFrame:
    """Find readings more than ``threshold`` MAD-based standard deviations from their sensor's median."""
    value_col = "measurement_value"
    readings = filter_usable_readings(gold).select(
        "sensor_id", "utc_timestamp", value_col
    )
    value_counts = compute_cumulative_counts(readings, ["sensor_id"], value_col)
    eligible_sensors = value_counts.filter(
        F.col("copies_overall") >= min_readings
    ).groupBy("sensor_id")
    medians = materialize(
        eligible_sensors.agg(median(value_col).alias("sensor_median")), "medians"
    )

    residual = F.col(value_col) - F.col("sensor_median")
    deviations = join_lookups(value_counts, medians).withColumn(
        "deviation", F.abs(residual)
    )
    mads = (
        compute_cumulative_counts(
            deviations, ["sensor_id"], "deviation", weight="copies"
        )
        .groupBy("sensor_id")
        .agg(median("deviation").alias("spread"))
    )
    sensor_stats = materialize(
        medians.join(mads, "sensor_id").filter(F.col("spread") > 0), "scales"
    )
    return (
        join_lookups(readings, sensor_stats)
        .withColumn("score", F.try_divide(residual, MAD_TO_SIGMA * F.col("spread")))
        .filter(F.abs("score") > threshold)
        .drop("spread")
        .distinct()
    )


def daily_sensor_sketches(gold: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog ``sketch`` of sensor ids per UTC date."""
    return (
        gold.filter(all_not_null("sensor_id", "utc_timestamp"))
        .groupBy(to_utc_date("utc_timestamp").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("sensor_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per date and trailing 7-day window, using only the daily sketches."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(6)))
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", day_offset)
        .groupBy(F.date_add("reading_date", "days_later").alias("reading_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "sensors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensors_7d"),
        )
        .filter(all_not_null("readings"))
    )
