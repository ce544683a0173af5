"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed partition based only on its size in bytes, and only if no
later step relies on the join's partitioning. These joins detect hot keys by row count instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import get_task_count

# A lookup table with this many rows builds a hash table of a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Only the most frequent keys can be hot, and a list of this length is safe to broadcast.
_MAX_SPLIT_KEYS = 100_000
_READINGS_PER_SLICE = 100_000


def fits_broadcast(catalogue: DataFrame) -> bool:
    """Return whether a lookup table is small enough to broadcast, assuming a few narrow columns."""
    return catalogue.count() <= MAX_BROADCAST_ROWS


def join_lookups(rows: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Inner join ``rows`` to each lookup table on that table's first column. Unmatched rows are dropped.

    Small lookup tables are broadcast. Large ones are first combined on the keys present in
    ``rows``, so that ``rows`` is shuffled only once.
    """
    if all(map(fits_broadcast, lookups)):
        for lookup in lookups:
            rows = rows.join(F.broadcast(lookup), lookup.columns[0])
        return rows
    keys = [lookup.columns[0] for lookup in lookups]
    combined_lookup = rows.select(*keys).distinct()
    for key, lookup in zip(keys, lookups):
        combined_lookup = combined_lookup.join(lookup, key)
    # Salt by partition id: unlike a row hash, it also spreads out duplicate rows.
    return salted_join(
        rows, combined_lookup, keys, F.spark_partition_id(), _READINGS_PER_SLICE
    )


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    salt: Column,
    rows_per_slice: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``many`` to ``few``, splitting each hot key in ``many`` into slices by the integer ``salt``.

    The key's rows in ``few`` are replicated to every slice, so ``how`` must be a join type that
    drops unmatched rows of ``few``. The ``salt`` of a row must be deterministic across task
    retries.

    Keys are counted once, eagerly. If there are no hot keys, Spark chooses the join strategy.
    """
    spark, keys = many.sparkSession, list(keys)
    slices_needed = F.least(
        F.ceil(F.count("*") / rows_per_slice), F.lit(4 * get_task_count(spark))
    )
    slice_counts = (
        many.groupBy(*keys)
        .agg(slices_needed.alias("_slices"))
        .filter(F.col("_slices") > 1)
    )
    hot_keys_arrow = (
        slice_counts.sort(F.desc("_slices"), *keys).limit(_MAX_SPLIT_KEYS).toArrow()
    )
    if not hot_keys_arrow.num_rows:
        return many.join(few, keys, how)
    hot_keys = F.broadcast(spark.createDataFrame(hot_keys_arrow, slice_counts.schema))

    def assign_slices(rows: DataFrame, slice_id: Column) -> DataFrame:
        return (
            rows.join(hot_keys, keys, "left")
            .withColumn("_slice", slice_id)
            .drop("_slices")
        )

    num_slices = F.coalesce("_slices", F.lit(1))
    many = assign_slices(
        many.withColumn("_salt", salt), F.pmod("_salt", num_slices)
    ).drop("_salt")
    few = assign_slices(few, F.explode(F.sequence(F.lit(0), num_slices - 1)))
    # Force a sort-merge join: a broadcast join would not shuffle ``many``, so the skew would remain.
    return many.join(few.hint("merge"), [*keys, "_slice"], how).drop("_slice")
