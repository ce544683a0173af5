"""Skew-resistant ordered scans: row numbers, running totals and exact quantiles.

A window partitioned by key would send all rows of a hot key through one task. Here the rows are
range-partitioned into *blocks* of roughly equal size instead, so a hot key spans many blocks. Each
block is scanned independently, and only one summary row per key and block is exchanged.

The number of blocks is always explicit. Otherwise Spark would coalesce them by compressed size,
which would recombine the highly compressible rows of a hot key. Keys must not be null.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlake.session import get_task_count
from sensorlake.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Approximate maximum rows per block, until the boundary sample reaches _MAX_SAMPLE_SIZE.
_BLOCK_ROWS = 4_000_000
_SAMPLE_PER_BLOCK = 16
_MAX_SAMPLE_SIZE = 1_000_000


def _with_origin(rows: DataFrame) -> DataFrame:
    """Add ``_origin``, derived from the row's input partition and, if available, its row range in the source file."""
    partition_offset = F.spark_partition_id().cast("long") * 2**32
    try:
        file_chunk = F.shiftright(rows.metadataColumn("_metadata")["row_index"], 12)
    except AnalysisException:
        file_chunk = F.lit(0)
    return rows.select("*", (partition_offset + file_chunk).alias("_origin"))


def sort_with_skew_handling(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort ``rows``, spreading large groups with equal sort keys across many tasks.

    Ties are split by the row's position in the input. Unlike a random salt, this is deterministic
    across task retries.
    """
    num_blocks = get_task_count(rows.sparkSession)
    partitioned = _with_origin(rows).repartitionByRange(num_blocks, *order, "_origin")
    return partitioned.select(*rows.columns).sortWithinPartitions(*order)


def range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``rows`` and add ``_block``, non-decreasing in ``order``. ``order`` must be unique.

    Each block is one partition, and the partitioning is visible to the planner: windows and
    aggregations whose keys include ``_block`` need no further shuffle. The boundaries are computed
    eagerly, so a row stays in the same block when recomputed.
    """
    bounds = _sample_block_bounds(rows, order)
    sorted_bounds = F.array_sort(F.collect_list(F.struct(*order)))
    block_starts = (
        rows.sparkSession.createDataFrame(bounds, rows.select(*order).schema)
        .coalesce(1)
        .agg(sorted_bounds)
        .scalar()
    )
    # Binary search, with one projection per bit of the block id.
    rows = rows.withColumn("_block", F.lit(0))
    for bit in reversed(range(bounds.num_rows.bit_length())):
        candidate_block = F.col("_block") + (1 << bit)
        is_at_or_after_start = F.get(block_starts, candidate_block - 1) <= F.struct(
            *order
        )
        rows = rows.withColumn(
            "_block",
            F.when(is_at_or_after_start, candidate_block).otherwise(F.col("_block")),
        )
    return rows.repartitionById(bounds.num_rows + 1, "_block")


def _sample_block_bounds(rows: DataFrame, order: Sequence[str]) -> pa.Table:
    """Return the lower bound of every block except the first.

    There is one block per task, or more if they would be too large. Rows are sampled by a hash of
    the ``order`` columns. If those are the keys of an aggregation, Spark pushes the sample below
    it. The sampling rate starts low and is increased for small tables.
    """
    num_blocks, sample_interval, row_hash = (
        get_task_count(rows.sparkSession),
        _BLOCK_ROWS // _SAMPLE_PER_BLOCK,
        F.xxhash64(*order),
    )
    while True:
        sample = (
            rows.select(*order)
            .filter(row_hash % sample_interval == 0)
            .sort(row_hash)
            .limit(_MAX_SAMPLE_SIZE)
            .toArrow()
        )
        if sample_interval == 1 or sample.num_rows >= num_blocks * _SAMPLE_PER_BLOCK:
            break
        sample_interval = max(
            sample_interval
            * (sample.num_rows + 1)
            // (8 * num_blocks * _SAMPLE_PER_BLOCK),
            1,
        )
    num_blocks = min(
        max(num_blocks, sample.num_rows * sample_interval // _BLOCK_ROWS),
        sample.num_rows,
    )
    bound_indices = pa.array(
        (sample.num_rows * block // num_blocks for block in range(1, num_blocks)),
        pa.int64(),
    )
    return sample.sort_by([(name, "ascending") for name in order]).take(bound_indices)


def _sort_with_positions(rows: DataFrame, order: SortOrder) -> DataFrame:
    return sort_with_skew_handling(rows, order).withColumns(
        {"_block": F.spark_partition_id(), "_position": F.monotonically_increasing_id()}
    )


def _all_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys or [F.lit(0)])


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        _all_blocks_window(keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_block_offsets(sorted_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the offset per key and block that converts ``_position`` to a row number."""
    block_sizes = sorted_rows.groupBy(*keys, "_block").agg(
        F.count("*").alias("rows"), F.min("_position").alias("first")
    )
    preceding_count = F.coalesce(
        F.sum("rows").over(_preceding_blocks_window(keys)), F.lit(0)
    )
    return block_sizes.select(
        *keys, "_block", (preceding_count + 1 - F.col("first")).alias("_shift")
    )


def _seq_no() -> Column:
    return (F.col("_position") + F.col("_shift")).alias("seq_no")


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``seq_no``, the 1-based row number within each key, sorted by ``order``."""
    sorted_rows = materialize(_sort_with_positions(rows, [*keys, *order]), "sorted")
    with_offsets = sorted_rows.join(
        _compute_block_offsets(sorted_rows, keys), [*keys, "_block"]
    )
    return with_offsets.select(*rows.columns, _seq_no())


@contextmanager
def sorted_with_row_numbers(rows: DataFrame, order: SortOrder) -> Iterator[DataFrame]:
    """Sort ``rows`` globally and number them as ``seq_no``, preserving the order for a writer.

    The sorted rows are cached inside the ``with`` block. A lost partition is recomputed with
    the same boundaries, so its row numbers are stable.
    """
    sorted_rows = _sort_with_positions(rows, order).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        # Safe to broadcast: one row per block, regardless of table size.
        offsets = F.broadcast(_compute_block_offsets(sorted_rows, []))
        yield sorted_rows.join(offsets, "_block").select(_seq_no(), *rows.columns)
    finally:
        sorted_rows.unpersist()


def add_running_totals(
    rows: DataFrame, keys: Sequence[str], order: str, amounts: Sequence[str]
) -> DataFrame:
    """Add each key's running total by ``order`` (``<amount>_so_far``) and grand total (``<amount>_overall``).

    ``order`` must be unique within a key, and the ``amounts`` must not be null.
    """
    block_window = Window.partitionBy("_block", *keys).orderBy(order)
    frames = {
        "so_far": block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "overall": block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{a}_{name}": F.sum(a).over(frames[name]) for a in amounts for name in frames
    }
    local_totals = materialize(
        range_partition(rows, [*keys, order]).withColumns(sums), "totals"
    )

    # Only keys that span a boundary have totals in other blocks, so this is at most two rows per block.
    cross_block_totals = (
        local_totals.groupBy(*keys, "_block")
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .select(
            *keys,
            "_block",
            F.count("*").over(_all_blocks_window(keys)).alias("_blocks"),
            *(
                F.sum(a).over(_preceding_blocks_window(keys)).alias(f"_{a}_before")
                for a in amounts
            ),
            *(
                F.sum(a).over(_all_blocks_window(keys)).alias(f"_{a}_overall")
                for a in amounts
            ),
        )
        .filter(F.col("_blocks") > 1)
    )
    return local_totals.join(
        F.broadcast(cross_block_totals), [*keys, "_block"], "left"
    ).select(
        *rows.columns,
        *(
            (F.coalesce(f"_{a}_before", F.lit(0)) + F.col(f"{a}_so_far")).alias(
                f"{a}_so_far"
            )
            for a in amounts
        ),
        *(
            F.coalesce(f"_{a}_overall", f"{a}_overall").alias(f"{a}_overall")
            for a in amounts
        ),
    )


def compute_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return a cumulative histogram of ``value`` per key: ``copies``, ``copies_so_far`` and ``copies_overall``.

    Group the result by ``keys`` and aggregate it with :func:`median` or :func:`percentile`.
    Spark's built-in exact percentile would hold all of a key's distinct values in one task.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    histogram = rows.groupBy(*keys, value).agg(frequency.alias("copies"))
    return add_running_totals(histogram, keys, value, ["copies"])


def percentile(value: str, percent: int) -> Column:
    """Return the nearest-rank percentile aggregate: the smallest value >= at least ``percent`` % of the rows."""
    reaches_percentile = (
        F.col("copies_so_far") * 100 >= F.col("copies_overall") * percent
    )
    return F.min(F.when(reaches_percentile, F.col(value)))


def median(value: str) -> Column:
    """Return the median aggregate: the middle value, or the mean of the middle two."""
    is_past_midpoint = F.col("copies_so_far") * 2 > F.col("copies_overall")
    return (percentile(value, 50) + F.min(F.when(is_past_midpoint, F.col(value)))) / 2
