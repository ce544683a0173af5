"""Gaps-and-islands operators for time series: constant-value runs and span merging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlake.operators.ordering import range_partition


def _running_count(condition: Column, window: WindowSpec) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count_if(condition).over(frame)


def find_constant_runs(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    min_length: int = 1,
) -> DataFrame:
    """Find the maximal runs of a constant non-null ``value_col``. Timestamps must be unique per key.

    Returns the keys, the value, ``run_start``, ``run_end``, ``instants`` and ``next_start``, the
    first timestamp after the run. Runs are detected per range-partitioned block. Only a block's first
    and last run can cross a boundary, so only those are merged across the key's blocks.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    value_changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(block_window))
    partial_runs = (
        range_partition(series, [*keys, time_col])
        .withColumns(
            {"changed": value_changed, "next_time": F.lead(time_col).over(block_window)}
        )
        .withColumn("piece", _running_count(F.col("changed"), block_window))
        .groupBy(*keys, "_block", "piece", value_col)
        .agg(
            F.min(time_col).alias("run_start"),
            F.max(time_col).alias("run_end"),
            F.count("*").alias("instants"),
            F.max_by("next_time", time_col).alias("next_start"),
        )
    )

    is_first_in_block = F.col("piece") == 1
    is_boundary_run = is_first_in_block | F.col("next_start").isNull()
    partial_runs = partial_runs.filter(
        is_boundary_run | (F.col("instants") >= min_length)
    )
    partial_runs = partial_runs.withColumn(
        "inner_start", F.when(~is_boundary_run, F.col("run_start"))
    )

    merge_window = Window.partitionBy(*keys, "inner_start").orderBy("run_start")
    is_continuation = is_first_in_block & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(merge_window)
    )
    next_start = F.coalesce("next_start", F.lead("run_start").over(merge_window))
    return (
        partial_runs.withColumns(
            {"starts_run": ~is_continuation, "next_start": next_start}
        )
        .withColumn("run", _running_count(F.col("starts_run"), merge_window))
        .groupBy(*keys, "inner_start", "run", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("instants").alias("instants"),
            F.max_by("next_start", "run_start").alias("next_start"),
        )
        .filter(F.col("instants") >= min_length)
        .drop("inner_start", "run")
    )


def assign_span_ids(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``span``, an id shared by a key's consecutive spans that are at most ``max_gap`` apart.

    Spans have integer ``start`` and ``end`` columns. One task processes all spans of a key, so pass
    hourly or daily aggregates, whose row count is bounded by the time range, rather than raw readings.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") - prev_max_end > max_gap)
        .withColumn("span", F.count_if("after_gap").over(window))
        .drop("after_gap")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, **aggregations: Column
) -> DataFrame:
    """Merge the spans grouped by :func:`assign_span_ids`, computing ``aggregations`` per group."""
    return (
        assign_span_ids(spans, keys, max_gap)
        .groupBy(*keys, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )
        .drop("span")
    )
