"""Per-sensor time series for charts: rolling means, gap filling and downsampling.

Readings are averaged per hour first, so window functions process at most one row per sensor and hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import SECONDS_PER_HOUR, hour_start, to_epoch_period
from sensorlake.functions.values import all_not_null
from sensorlake.operators.levels import compute_sensor_levels
from sensorlake.operators.readings import latest_first_key


def rolling_24h_mean(gold: DataFrame) -> DataFrame:
    """Compute hourly means and their rolling mean over the trailing 24 clock hours."""
    window_24h = Window.partitionBy("sensor_id").orderBy("hour").rangeBetween(-23, 0)
    return compute_sensor_levels(gold).select(
        "sensor_id",
        hour_start("hour").alias("hour_start"),
        F.col("level").alias("hour_mean"),
        F.count("*").over(window_24h).cast("int").alias("hours_in_window"),
        F.avg("level").over(window_24h).alias("mean_24h"),
    )


def hourly_gap_fill(gold: DataFrame, max_missing_hours: int = 5) -> DataFrame:
    """Compute hourly means, filling gaps of up to ``max_missing_hours`` by linear interpolation."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    hours_to_next = F.col("to_next")
    step = F.col("step")
    hours_to_fill = F.when(
        hours_to_next <= max_missing_hours + 1, hours_to_next - 1
    ).otherwise(0)
    interpolated_delta = F.when(
        step > 0, F.col("rise") * step / hours_to_next
    ).otherwise(0.0)
    return (
        compute_sensor_levels(gold)
        .withColumns(
            {
                "to_next": F.lead("hour").over(sensor_window) - F.col("hour"),
                "rise": F.lead("level").over(sensor_window) - F.col("level"),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            "sensor_id",
            hour_start(F.col("hour") + step).alias("hour_start"),
            (F.col("level") + interpolated_delta).alias("hour_value"),
            (step > 0).alias("filled"),
        )
    )


def downsample(gold: DataFrame, bucket_s: int = 6 * SECONDS_PER_HOUR) -> DataFrame:
    """Return the first, last, min and max value per sensor and time bucket, preserving peaks for charts."""
    value_col = "measurement_value"
    bucket_start = F.timestamp_seconds(
        to_epoch_period("utc_timestamp", bucket_s) * bucket_s
    )
    return (
        gold.filter(
            all_not_null("sensor_id", "utc_timestamp", value_col) & ~F.isnan(value_col)
        )
        .groupBy("sensor_id", bucket_start.alias("bucket_start"))
        .agg(
            F.count("*").alias("readings"),
            F.min(F.struct("utc_timestamp", value_col))[value_col].alias("first_value"),
            F.min(F.struct(latest_first_key(), value_col))[value_col].alias(
                "last_value"
            ),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
        )
    )
