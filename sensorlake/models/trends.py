"""Estimate per-station pollution trends with the Theil-Sen slope and Kendall's tau.

Both are defined over all pairs of dates, but pairs are never shuffled, and long series never enumerate
them all. A pair's slope lies between two bounds if its order differs when the levels are detrended by
each bound, and merge sort can count and index these inversions. The median slope is therefore found by
randomised selection: sample inversions, narrow the bounds and count again (Matoušek, 1991).
A series of n dates takes O(log n) sorts and O(n log n) memory.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import comb, isqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import CHANGE_TOLERANCE
from sensorlake.operators.joins import join_lookups
from sensorlake.operators.levels import get_sensor_pollutants, filter_usable_readings
from sensorlake.operators.ordering import compute_cumulative_counts, median
from sensorlake.session import get_task_count
from sensorlake.sources.scratch import materialize

# Maximum number of pairs held in memory at once for a single series.
PAIR_BUDGET = 1 << 15

_SERIES_KEY = ["location_id", "pollutant"]


def compute_daily_medians(gold: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the exact median ``level`` of usable readings per station, pollutant and UTC ``day``."""
    value_col = "measurement_value"
    group_cols = [*_SERIES_KEY, "day"]
    readings = join_lookups(
        filter_usable_readings(gold), get_sensor_pollutants(sensors)
    ).withColumn("day", F.unix_date("reading_date"))
    return (
        compute_cumulative_counts(readings, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(median(value_col).alias("level"))
    )


def fit_pollution_trends(gold: DataFrame, sensors: DataFrame) -> DataFrame:
    """Fit a trend to the daily medians of each station and pollutant, over its ``day_count`` dates.

    ``slope_per_day`` is the median pairwise slope per calendar day. ``tau`` is the fraction of
    increasing pairs minus the fraction of decreasing pairs. Both are null for a single date.
    """
    return _fit_per_series(
        compute_daily_medians(gold, sensors), fit_trend, ["slope_per_day", "tau"]
    )


def assess_trend_significance(
    gold: DataFrame, sensors: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Run the Mann-Kendall significance test on each trend from :func:`fit_pollution_trends`.

    ``verdict`` is "rising" or "falling" if ``z_score`` is significant at the two-sided ``confidence``, and
    "unclear" otherwise. ``slope_low`` and ``slope_high`` are the slope's confidence interval (Sen, 1968), or null
    with too few dates. The test assumes independent days, so autocorrelated weather overstates significance.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    z_score = F.col("z_score")
    output_cols = ["slope_per_day", "slope_low", "slope_high", "z_score"]
    verdict = (
        F.when(z_score > z_critical, "rising")
        .when(z_score < -z_critical, "falling")
        .otherwise("unclear")
    )
    trend_stats = _fit_per_series(
        compute_daily_medians(gold, sensors),
        partial(assess_trend, critical=z_critical),
        output_cols,
    )
    return trend_stats.withColumn("verdict", verdict)


def detect_change_points(
    gold: DataFrame, sensors: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Classify each series' change as a step (e.g. a road closure or sensor replacement) or a gradual drift.

    ``break_date`` is the first date after the split that maximises the rank statistic (Pettitt, 1979), taking
    the earliest on ties. ``level_before`` and ``level_after`` are the segment medians. ``step_error`` is the mean
    absolute error of the daily levels against these medians, and ``trend_error`` against the Theil-Sen line.

    ``shape`` is "unclear" unless the approximate ``p_value`` is significant at ``confidence``. It is then
    "step" if the step model fits better than the line, and "drift" otherwise. A single date has no break date,
    ``level_after``, p-value or trend line. Days are assumed independent, as in :func:`assess_trend_significance`.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    levels = materialize(compute_daily_medians(gold, sensors), "levels")
    slopes = _fit_per_series(levels, fit_trend, ["slope_per_day", "tau"])
    series_window = Window.partitionBy(*_SERIES_KEY)
    level = F.col("level")
    is_after_break = F.col("later")
    daily_fits = (
        _with_strongest_split(levels.join(slopes, _SERIES_KEY))
        .withColumn(
            "later", F.coalesce(F.col("day") >= F.col("split.day"), F.lit(False))
        )
        .withColumn(
            "detrended",
            level
            - F.col("slope_per_day")
            * (F.col("day") - F.min("day").over(series_window)),
        )
        .withColumn("intercept", F.median("detrended").over(series_window))
        .withColumn(
            "part_level",
            F.median(level).over(Window.partitionBy(*_SERIES_KEY, is_after_break)),
        )
    )
    n = F.col("day_count").cast("double")
    pettitt_stat = F.max("split.strength").cast("double")
    p_value = 2 * F.exp(-6 * pettitt_stat**2 / (n**3 + n**2))
    change_points = daily_fits.groupBy(*_SERIES_KEY, "day_count").agg(
        F.date_from_unix_date(F.max("split.day")).alias("break_date"),
        F.max(F.when(~is_after_break, F.col("part_level"))).alias("level_before"),
        F.max(F.when(is_after_break, F.col("part_level"))).alias("level_after"),
        F.when(p_value > 1, 1.0).otherwise(p_value).alias("p_value"),
        F.avg(F.abs(level - F.col("part_level"))).alias("step_error"),
        F.avg(F.abs(F.col("detrended") - F.col("intercept"))).alias("trend_error"),
    )
    better_fit = F.when(
        F.col("step_error") + CHANGE_TOLERANCE < F.col("trend_error"), "step"
    ).otherwise("drift")
    return change_points.withColumn(
        "shape",
        F.when(F.col("p_value") < 1 - confidence, better_fit).otherwise("unclear"),
    )


def _with_strongest_split(levels: DataFrame) -> DataFrame:
    """Add each series' best ``split``: the first ``day`` after it, and its Pettitt statistic as ``strength``.

    The statistic is the absolute difference between the increasing and decreasing pair counts across the split. Pairs
    within the first segment cancel, so a running sum of each date's higher minus lower level counts avoids a self-join.
    """
    series_window = Window.partitionBy(*_SERIES_KEY)

    def count_levels_through_current(direction: str) -> Column:
        frame = f"ORDER BY level {direction} RANGE BETWEEN UNBOUNDED PRECEDING AND {CHANGE_TOLERANCE:e} FOLLOWING"
        return F.expr(f"count(*) OVER (PARTITION BY {', '.join(_SERIES_KEY)} {frame})")

    preceding_window = series_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split = F.struct("strength", (-F.col("day")).alias("earliness"), "day")
    return (
        levels.withColumn(
            "balance",
            count_levels_through_current("DESC") - count_levels_through_current("ASC"),
        )
        .withColumn("strength", F.abs(F.sum("balance").over(preceding_window)))
        .withColumn(
            "split",
            F.max(F.when(F.col("strength").isNotNull(), split)).over(series_window),
        )
    )


def fit_trend(
    days: np.ndarray, levels: np.ndarray, budget: int = PAIR_BUDGET
) -> tuple[float | None, float | None]:
    """Return the Theil-Sen slope and Kendall's tau of ``levels`` over distinct, ascending ``days``.

    Changes within ``CHANGE_TOLERANCE`` count as ties. If the median slope is itself that small but
    nonzero, it is only accurate to that tolerance for series with more than ``budget`` pairs.
    """
    pair_count = comb(len(days), 2)
    if not pair_count:
        return None, None
    s_statistic, middle_slopes = _select_ranked_slopes(
        days, levels, [(pair_count - 1) // 2, pair_count // 2], budget
    )
    return np.mean(middle_slopes), s_statistic / pair_count


def assess_trend(
    days: np.ndarray, levels: np.ndarray, critical: float, budget: int = PAIR_BUDGET
) -> tuple[float | None, ...]:
    """Return the :func:`fit_trend` slope, its confidence bounds at the ``critical`` z-value, and the z-score."""
    pair_count = comb(len(days), 2)
    if not pair_count:
        return None, None, None, None
    tie_boundaries = np.flatnonzero(np.diff(np.sort(levels)) > CHANGE_TOLERANCE) + 1
    tie_sizes = np.diff(tie_boundaries, prepend=0, append=len(days))
    std_dev = np.sqrt(
        _mann_kendall_variance(len(days)) - _mann_kendall_variance(tie_sizes).sum()
    )
    tail_count = int((pair_count - critical * std_dev) // 2)
    ranks = [
        (pair_count - 1) // 2,
        pair_count // 2,
        *([tail_count - 1, pair_count - tail_count] if tail_count > 0 else []),
    ]
    s_statistic, slopes = _select_ranked_slopes(days, levels, ranks, budget)
    z_score = (s_statistic - np.sign(s_statistic)) / std_dev if std_dev else 0.0
    return np.mean(slopes[:2]), *(slopes[2:] or [None, None]), z_score


def _mann_kendall_variance(n: np.ndarray | int) -> np.ndarray | float:
    """Return the variance of the Mann-Kendall S statistic for ``n`` distinct values under the null hypothesis."""
    return n * (n - 1.0) * (2 * n + 5) / 18


def _select_ranked_slopes(
    days: np.ndarray, levels: np.ndarray, ranks: list[int], budget: int
) -> tuple[int, list[float]]:
    """Return the S statistic (increasing minus decreasing pairs) and the slopes at the zero-based ``ranks``."""
    pair_count = comb(len(days), 2)
    if pair_count <= budget:
        slopes = _slopes(days, levels, *np.triu_indices(len(days), 1), CHANGE_TOLERANCE)
        return int(np.sign(slopes).sum()), np.partition(slopes, ranks)[ranks].tolist()
    discordant, concordant = (
        _Inversions(signed, signed + CHANGE_TOLERANCE).count
        for signed in (levels, -levels)
    )
    nonzero_slopes = {
        rank: _select_slope(days, levels, rank, budget)
        for rank in set(ranks)
        if not discordant <= rank < pair_count - concordant
    }
    return concordant - discordant, [nonzero_slopes.get(rank, 0.0) for rank in ranks]


def _fit_per_series(
    levels: DataFrame,
    fit_fn: Callable[[np.ndarray, np.ndarray], tuple],
    figures: list[str],
) -> DataFrame:
    """Apply ``fit_fn`` to each series' days and levels, returning ``day_count`` and the columns named in ``figures``."""
    result_type = pa.struct(dict.fromkeys(figures, pa.float64()))

    def fit_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            days, values = (
                np.nan_to_num(column.to_numpy()) for column in batch.flatten().flatten()
            )
            end_offsets = np.cumsum(batch.value_lengths().to_numpy())
            yield pa.array(
                map(
                    fit_fn,
                    np.split(days, end_offsets)[:-1],
                    np.split(values, end_offsets),
                ),
                result_type,
            )

    # A series has at most one row per day. Fitting is CPU-bound, so set the partition count explicitly.
    levels = levels.repartition(get_task_count(levels.sparkSession), *_SERIES_KEY)
    series = levels.groupBy(*_SERIES_KEY).agg(
        F.array_sort(F.collect_list(F.struct("day", "level"))).alias("series")
    )
    trend = F.arrow_udf(fit_batches, ", ".join(f"{name} double" for name in figures))(
        "series"
    )
    return series.select(
        *_SERIES_KEY, F.size("series").alias("day_count"), F.inline(F.array(trend))
    )


def _slopes(
    days: np.ndarray,
    levels: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    noise: float = 0,
) -> np.ndarray:
    delta = levels[second] - levels[first]
    return np.where(np.abs(delta) > noise, delta / (days[second] - days[first]), 0)


class _Inversions:
    """Count and index the pairs ``i < j`` with ``left_values[i] > right_values[j]`` without enumerating them."""

    def __init__(self, left_values: np.ndarray, right_values: np.ndarray):
        size = len(left_values)
        ranks = np.unique([left_values, right_values], return_inverse=True)[1].reshape(
            2, size
        )
        indices = np.arange(size)
        merge_passes, offset = [], 0
        for depth in range((size - 1).bit_length()):
            # In each block, a right-half element forms inversions with a suffix of the sorted left half.
            block = indices >> depth + 1
            in_right = indices >> depth & 1 == 1
            keys = ranks + block * 2 * size
            left = indices[~in_right]
            right = indices[in_right]
            left = left[np.argsort(keys[0, left])]
            tail_starts = np.searchsorted(keys[0, left], keys[1, right], "right")
            tail_ends = block[right] + 1 << depth
            merge_passes.append(
                (left, right, offset + tail_ends, tail_ends - tail_starts)
            )
            offset += len(left)
        self._left, self._right, self._tail_ends, tail_lengths = map(
            np.concatenate, zip(*merge_passes)
        )
        self._so_far = np.cumsum(tail_lengths)
        self.count = int(self._so_far[-1])

    def pick(self, inversion_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs ``(i, j)`` for the zero-based ``inversion_ids``."""
        tail_idx = np.searchsorted(self._so_far, inversion_ids, "right")
        return (
            self._left[
                self._tail_ends[tail_idx] - (self._so_far[tail_idx] - inversion_ids)
            ],
            self._right[tail_idx],
        )


def _select_slope(
    days: np.ndarray, levels: np.ndarray, rank: int, budget: int
) -> float:
    """Return the pairwise slope at the zero-based ``rank``. Slopes are compared as exact fractions."""
    ratios = [level.as_integer_ratio() for level in levels.tolist()]
    scale = max(denominator for _, denominator in ratios)
    points = [
        (day, numerator * (scale // denominator))
        for day, (numerator, denominator) in zip(days.tolist(), ratios)
    ]
    indices = range(len(points))
    rng = np.random.default_rng(0)

    def sort_by_residual(first: int, second: int) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the point order just below and just above a pair's slope, each with the count of smaller slopes."""
        (x0, y0), (x1, y1) = sorted((points[first], points[second]))
        residuals = [y * (x1 - x0) - x * (y1 - y0) for x, y in points]
        for tie_order in (indices, reversed(indices)):
            order = np.array(sorted(tie_order, key=residuals.__getitem__))
            yield order, _Inversions(order, order).count

    lower_order, upper_order, rank_offset = (
        np.array(indices),
        np.array(indices[::-1]),
        0,
    )
    while True:
        permutation = np.argsort(upper_order)[lower_order]
        candidates = _Inversions(permutation, permutation)
        sample_ids = (
            np.arange(candidates.count)
            if candidates.count <= budget
            else rng.integers(candidates.count, size=budget)
        )
        first, second = (
            lower_order[idx] for idx in candidates.pick(np.sort(sample_ids))
        )
        slopes = _slopes(days, levels, first, second)
        slope_order = np.argsort(slopes)
        if candidates.count <= budget:
            return slopes[slope_order[rank - rank_offset]]
        expected_rank = (rank - rank_offset) * budget // candidates.count
        for pivot in slope_order.take(
            [expected_rank - isqrt(budget), expected_rank + isqrt(budget)], mode="clip"
        ):
            (order_below, count_lt), (order_above, count_le) = sort_by_residual(
                first[pivot], second[pivot]
            )
            if rank < count_lt:
                upper_order = order_below
                break
            if rank < count_le:
                return slopes[pivot]
            if count_le > rank_offset:
                lower_order, rank_offset = order_above, count_le
