"""One-hour-ahead forecasts for PM2.5 sensors.

A single linear model is shared by all sensors. It combines the most recent hours, with spikes
removed, and the trailing 24-hour average, both adjusted for the sensor's daily seasonality. A new
sensor has no seasonality estimate yet and is forecast from its recent hours alone.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import hour_start, timestamp_literal
from sensorlake.operators.levels import compute_pm25_levels
from sensorlake.sources.scratch import materialize

FEATURES = ("carried_over", "last_hour", "hour_before", "usual_now", "past_day")

# Regularize towards a persistence forecast (repeat the last hour). The prior is worth about ten typical hours.
_PRIOR_WEIGHTS = np.array([float(name == "last_hour") for name in FEATURES])
_PRIOR_STRENGTH = 100.0

# A level this far above the preceding hours, on a log scale, is treated as a transient spike.
_SPIKE_RATIO = 1.2

# Shrink seasonality estimated from few days towards zero by adding this many flat pseudo-days.
_PRIOR_DAYS = 2


def build_hourly_features(
    gold: DataFrame, sensors: DataFrame, train_until: datetime
) -> DataFrame:
    """Build lagged features for each sensor and hour that has data for the preceding hour.

    Daily seasonality is estimated from the hours that ended by ``train_until``. Those are flagged
    ``is_training``, and each is excluded from its own estimate (leave-one-out).
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    hour_of_day_window = Window.partitionBy("sensor_id", F.pmod("hour", F.lit(24)))

    def lag(column: str, hours: int = 1) -> Column:
        return F.lag(column, hours).over(sensor_window)

    expected = F.greatest(lag("log"), F.col("day"))
    despiked = F.when(F.col("log") > expected + _SPIKE_RATIO, expected).otherwise(
        F.col("log")
    )
    deviation = F.col("swing")
    leave_one_out_sum = F.sum(deviation).over(hour_of_day_window) - F.coalesce(
        deviation, F.lit(0.0)
    )
    leave_one_out_count = F.count(deviation).over(
        hour_of_day_window
    ) - deviation.isNotNull().cast("int")
    seasonality = F.coalesce(
        leave_one_out_sum / (leave_one_out_count + _PRIOR_DAYS), F.lit(0.0)
    )
    return (
        compute_pm25_levels(gold, sensors, "sensor_id", "hour")
        .withColumn(
            "is_training",
            hour_start(F.col("hour") + 1) <= timestamp_literal(train_until),
        )
        .withColumn("log", F.log1p("level"))
        .withColumn("day", F.avg("log").over(sensor_window.rangeBetween(-24, -1)))
        .withColumn("calm", despiked)
        .withColumn("swing", F.when(F.col("is_training"), F.col("calm") - F.col("day")))
        .withColumn("rhythm", seasonality)
        .select(
            "sensor_id",
            hour_start("hour").alias("hour_start"),
            "is_training",
            (lag("hour") == F.col("hour") - 1).alias("follows"),
            F.col("level").alias("actual"),
            lag("level").alias("previous"),
            F.expm1("calm").alias("label"),
            F.expm1(lag("calm") + F.col("rhythm") - lag("rhythm")).alias(
                "carried_over"
            ),
            F.expm1(lag("calm")).alias("last_hour"),
            F.expm1(F.coalesce(lag("calm", 2), lag("calm"))).alias("hour_before"),
            F.expm1(F.col("day") + F.col("rhythm")).alias("usual_now"),
            F.expm1("day").alias("past_day"),
        )
        .filter("follows")
    )


def train(features: DataFrame) -> dict[str, float]:
    """Fit a weight for each of :data:`FEATURES` in a single pass over the training rows.

    This is a ridge regression with a persistence prior, so with little history the model stays
    close to repeating the last hour. Errors are weighted relative to the sensor's level, so that
    a few outlier sensors cannot dominate the fit.
    """
    sample_weight = 1 / (1 + F.greatest(*FEATURES, "label"))
    moment_exprs = (
        F.sum(sample_weight * F.col(a) * F.col(b))
        for a in FEATURES
        for b in (*FEATURES, "label")
    )
    row = features.filter("is_training").agg(*moment_exprs).first()
    moments = np.array([value or 0.0 for value in row]).reshape(len(FEATURES), -1)
    weights = np.linalg.solve(
        moments[:, :-1] + _PRIOR_STRENGTH * np.eye(len(FEATURES)),
        moments[:, -1] + _PRIOR_STRENGTH * _PRIOR_WEIGHTS,
    )
    return dict(zip(FEATURES, weights.tolist()))


def predict(weights: dict[str, float]) -> Column:
    """Return the non-negative forecast for each row of :func:`build_hourly_features`."""
    weighted_sum = sum(
        (weight * F.col(name) for name, weight in weights.items()), F.lit(0.0)
    )
    return F.greatest(weighted_sum, F.lit(0.0))


def forecast_next_hour(
    gold: DataFrame, sensors: DataFrame, train_until: datetime
) -> DataFrame:
    """Train on the hours before ``train_until`` and forecast each later hour from its history."""
    features = materialize(
        build_hourly_features(gold, sensors, train_until), "features"
    )
    predicted = predict(train(features)).alias("predicted")
    holdout = features.filter(~F.col("is_training"))
    return holdout.select("sensor_id", "hour_start", "actual", "previous", predicted)
