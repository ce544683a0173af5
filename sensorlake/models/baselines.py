"""Per-sensor baselines by sigma clipping, which iteratively removes outliers until none remain.

Clipping only removes values from the tails of a sensor's distribution. Each pass therefore sends a
task just the lowest and highest distinct values, with the core between them aggregated into one row of
moments. The task iterates until the sensor converges or clipping reaches the core, which needs another pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.levels import filter_usable_readings
from sensorlake.operators.readings import union_batches
from sensorlake.sources.scratch import materialize

# ``reach`` is the clipping threshold still to be applied, or null once the sensor has converged.
_CLIP_RESULT_SCHEMA = (
    "sensor_id bigint, readings bigint, kept bigint, rounds bigint, "
    "mean double, low double, high double, reach double"
)


def compute_clipped_baselines(
    gold: DataFrame, sigmas: float = 3, max_values_per_task: int = 2_000
) -> DataFrame:
    """Return the count (``kept``), mean and maximum of each sensor's readings after sigma clipping.

    Each iteration removes values more than ``sigmas`` sample standard deviations from the mean of
    the remaining values. ``rounds`` counts the iterations that removed at least one value.
    ``max_values_per_task`` affects only the number of passes.
    """
    remaining = (
        filter_usable_readings(gold)
        .groupBy("sensor_id", F.col("measurement_value").alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    within_threshold = F.abs(F.col("value") - F.col("mean")) <= F.col("reach")
    pass_results = []
    while True:
        value_counts = materialize(remaining, "values")
        summaries = _summarize_tails_and_core(
            value_counts, max(max_values_per_task // 2, 1)
        )
        pass_results.append(materialize(_sigma_clip(summaries, sigmas), "clipping"))
        unconverged = pass_results[-1].filter(F.isnotnull("reach"))
        if unconverged.isEmpty():
            break
        is_inlier = (
            F.col("value").between(F.col("low"), F.col("high")) & within_threshold
        )
        remaining = (
            value_counts.join(unconverged, "sensor_id")
            .filter(is_inlier)
            .select(*value_counts.columns)
        )

    return (
        union_batches(*pass_results)
        .groupBy("sensor_id")
        .agg(
            F.max("readings").alias("readings"),
            F.min("kept").alias("kept"),
            F.sum("rounds").cast("int").alias("rounds"),
            F.max(F.when(F.isnull("reach"), F.col("mean"))).alias("baseline_mean"),
            F.min("high").alias("baseline_max"),
        )
    )


def _summarize_tails_and_core(value_counts: DataFrame, tail_depth: int) -> DataFrame:
    """Aggregate each sensor's values into one row for the core and one row per tail value.

    The core consists of the values ranked at least ``tail_depth`` from both ends.
    """

    def get_core_bound(order: Column, name: str) -> DataFrame:
        # Spark pushes the rank limit down to each task, before the shuffle.
        rank = F.row_number().over(Window.partitionBy("sensor_id").orderBy(order))
        tail = value_counts.withColumn("rank", rank).filter(F.col("rank") <= tail_depth)
        return tail.groupBy("sensor_id").agg(F.max_by("value", "rank").alias(name))

    bounds = get_core_bound(F.asc("value"), "floor").join(
        get_core_bound(F.desc("value"), "ceiling"), "sensor_id"
    )
    value, frequency = F.col("value"), F.col("copies")
    in_core = value.between(F.col("floor"), F.col("ceiling"))
    # Compute moments relative to each group's minimum to avoid losing precision on large values.
    offset = value - F.col("origin")
    mean_offset = F.sum(frequency * offset) / F.sum(frequency)
    return (
        value_counts.join(materialize(bounds, "edges"), "sensor_id")
        .withColumn("origin", F.when(in_core, F.col("floor")).otherwise(value))
        .groupBy("sensor_id", "origin", in_core.alias("in_core"))
        .agg(
            F.sum(frequency).alias("copies"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            (F.col("origin") + mean_offset).alias("mean"),
            (
                F.sum(frequency * offset * offset)
                - F.sum(frequency) * mean_offset * mean_offset
            ).alias("squares"),
        )
        .drop("origin", "in_core")
    )


def _sigma_clip(summaries: DataFrame, sigmas: float) -> DataFrame:
    def clip_sensor(group: pa.Table) -> pa.Table:
        columns = ("copies", "low", "high", "mean", "squares")
        counts, low, high, means, sum_squares = (
            group[name].to_numpy() for name in columns
        )
        inliers = np.arange(len(counts))
        iterations = 0
        pending_threshold = None
        while True:
            mean = np.average(means[inliers], weights=counts[inliers])
            if low[inliers].min() == high[inliers].max():
                break
            squared_deviations = (
                sum_squares[inliers].clip(0)
                + counts[inliers] * (means[inliers] - mean) ** 2
            )
            threshold = sigmas * np.sqrt(
                squared_deviations.sum() / (counts[inliers].sum() - 1)
            )
            is_outlier = (
                np.maximum(mean - low[inliers], high[inliers] - mean) > threshold
            )
            if not is_outlier.any():
                break
            iterations += 1
            if (low < high)[inliers[is_outlier]].any():
                pending_threshold = threshold
                break
            inliers = inliers[~is_outlier]
        return pa.table(
            {
                "sensor_id": group["sensor_id"][:1],
                "readings": [counts.sum()],
                "kept": [counts[inliers].sum()],
                "rounds": [iterations],
                "mean": [mean],
                "low": [low[inliers].min()],
                "high": [high[inliers].max()],
                "reach": pa.array([pending_threshold], pa.float64()),
            }
        )

    return summaries.groupBy("sensor_id").applyInArrow(clip_sensor, _CLIP_RESULT_SCHEMA)
