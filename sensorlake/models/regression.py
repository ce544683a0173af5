"""Least-squares regression models, fitted per sensor or station.

The coefficients are closed-form expressions of variances and covariances. These are built-in
aggregates, so all models are fitted in a single pass without collecting any series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import hour_start
from sensorlake.functions.values import all_not_null, has_variation
from sensorlake.operators.levels import PM25, compute_pm25_levels
from sensorlake.operators.ridership import compute_station_loads
from sensorlake.operators.spatial import join_nearest
from sensorlake.schemas import POSITION_COLUMNS

# Two predictors are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def _safe_sqrt(mean_square: Column) -> Column:
    """Clamp to zero before the square root, since rounding can make a perfect fit's MSE negative."""
    return F.sqrt(F.greatest(mean_square, F.lit(0.0)))


def fit_low_cost_calibration(
    stations: DataFrame,
    sensors: DataFrame,
    gold: DataFrame,
    radius_m: float = 1_000,
    min_hours: int = 24,
) -> DataFrame:
    """Fit ``monitor = intercept + slope * sensor`` for each low-cost PM2.5 sensor.

    The monitor is the nearest reference-grade PM2.5 sensor within ``radius_m``. ``rmse_before``
    and ``rmse_after`` are the sensor's hourly RMSE against it before and after calibration.
    """
    pm25_sensors = sensors.filter(F.col("pollutant") == PM25).join(
        stations, "location_id"
    )
    low_cost_sensors = pm25_sensors.filter(~F.col("is_monitor")).select(
        "sensor_id", *POSITION_COLUMNS
    )
    monitors = pm25_sensors.filter("is_monitor").select(
        F.col("sensor_id").alias("reference_sensor_id"), *POSITION_COLUMNS
    )
    sensor_pairs = join_nearest(
        low_cost_sensors, monitors, "reference_sensor_id", radius_m
    )

    levels = compute_pm25_levels(gold, sensors, "sensor_id", "hour")
    reference_levels = levels.withColumnsRenamed(
        {"sensor_id": "reference_sensor_id", "level": "truth"}
    )
    slope = F.regr_slope("truth", "level")
    return (
        sensor_pairs.join(levels, "sensor_id")
        .join(reference_levels, ["reference_sensor_id", "hour"])
        .groupBy("sensor_id", "reference_sensor_id")
        .agg(
            F.count("*").alias("hour_count"),
            F.regr_intercept("truth", "level").alias("intercept"),
            slope.alias("slope"),
            _safe_sqrt(F.avg(F.pow(F.col("truth") - F.col("level"), 2))).alias(
                "rmse_before"
            ),
            _safe_sqrt(
                F.var_pop("truth") - slope * F.covar_pop("truth", "level")
            ).alias("rmse_after"),
            has_variation("level").alias("has_fit"),
        )
        .filter(F.col("has_fit") & (F.col("hour_count") >= min_hours))
        .drop("has_fit")
    )


def apply_calibration(
    calibration: DataFrame, gold: DataFrame, sensors: DataFrame, min_slope: float = 0.1
) -> DataFrame:
    """Apply the result of :func:`fit_low_cost_calibration` to all hours, even those without monitor data.

    A sensor with a slope below ``min_slope`` is a poor predictor of its reference monitor. Its
    rows are kept, with ``follows_monitor`` set to false.
    """
    calibrated_level = F.col("intercept") + F.col("slope") * F.col("level")
    return (
        compute_pm25_levels(gold, sensors, "sensor_id", "hour")
        .join(calibration, "sensor_id")
        .select(
            "sensor_id",
            hour_start("hour").alias("hour_start"),
            F.col("level").alias("pm25_raw"),
            F.greatest(calibrated_level, F.lit(0.0)).alias("pm25_calibrated"),
            F.col("rmse_after").alias("typical_error"),
            (F.col("slope") >= min_slope).alias("follows_monitor"),
        )
    )


def fit_transit_effect(
    counts: DataFrame,
    stops: DataFrame,
    stations: DataFrame,
    gold: DataFrame,
    sensors: DataFrame,
    min_hours: int = 48,
) -> DataFrame:
    """Fit ``level = intercept + per_boarding * load + carry_over * lagged level`` per station.

    ``level`` is the hourly mean PM2.5, and ``load`` is the hourly boardings at nearby stops.
    Stations with constant or collinear predictors have no unique solution and are excluded.
    """
    station_window = Window.partitionBy("location_id").orderBy("hour")
    is_consecutive = F.lag("hour").over(station_window) == F.col("hour") - 1
    hourly_features = (
        compute_pm25_levels(gold, sensors, "location_id", "hour")
        .withColumn(
            "earlier", F.when(is_consecutive, F.lag("level").over(station_window))
        )
        .filter(all_not_null("earlier"))
        .join(compute_station_loads(counts, stops, stations), ["location_id", "hour"])
    )

    cov = F.covar_pop
    var_load = cov("load", "load")
    cov_load_lag = cov("load", "earlier")
    var_lag = cov("earlier", "earlier")
    cov_load_level = cov("load", "level")
    cov_lag_level = cov("earlier", "level")
    determinant = var_load * var_lag - cov_load_lag * cov_load_lag
    load_coef = F.try_divide(
        cov_load_level * var_lag - cov_lag_level * cov_load_lag, determinant
    )
    lag_coef = F.try_divide(
        cov_lag_level * var_load - cov_load_level * cov_load_lag, determinant
    )
    intercept = F.avg("level") - load_coef * F.avg("load") - lag_coef * F.avg("earlier")
    residual_variance = (
        F.var_pop("level") - load_coef * cov_load_level - lag_coef * cov_lag_level
    )
    is_full_rank = determinant > _COLLINEARITY_TOLERANCE * var_load * var_lag
    return (
        hourly_features.groupBy("location_id")
        .agg(
            F.count("*").alias("hour_count"),
            intercept.alias("intercept"),
            load_coef.alias("per_boarding"),
            lag_coef.alias("carry_over"),
            _safe_sqrt(residual_variance).alias("rmse"),
            (has_variation("load") & has_variation("earlier") & is_full_rank).alias(
                "has_fit"
            ),
        )
        .filter(F.col("has_fit") & (F.col("hour_count") >= min_hours))
        .drop("has_fit")
    )
