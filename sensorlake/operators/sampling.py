"""Deterministic uniform sampling per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.ranking import top_per_key


def sample_per_key(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per key without replacement, numbered by ``seq_no``.

    Each row gets an exponentially distributed sort key and the smallest are selected. Sort keys are
    derived from a row hash, so input order and task retries do not affect them. Duplicate rows must
    not share a sort key, or they would be sampled all together or not at all. They are counted instead,
    and only their first ``size`` order statistics are generated: among ``n`` exponential variates, the
    spacing before the ``i``-th smallest is itself exponential with rate ``n - i + 1``.
    """

    def exponential_spacing(rank: Column) -> Column:
        random_bits = F.shiftrightunsigned(F.xxhash64("_hash", rank), 12)
        return -F.log((random_bits + 0.5) / 2.0**52) / (F.col("_copies") - rank + 1)

    rank = F.col("_turn")
    max_rank = F.least("_copies", F.lit(size)).cast("int")
    spacing_sum = F.aggregate(
        F.sequence(F.lit(1), rank),
        F.lit(0.0),
        lambda acc, i: acc + exponential_spacing(i),
    )
    sort_key = F.when(rank == 1, exponential_spacing(rank)).otherwise(spacing_sum)
    # xxhash64 skips nulls, so hash a null flag per column to distinguish their positions.
    null_flags = (F.col(name).isNull() for name in df.columns)
    candidates = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_hash", F.xxhash64(*df.columns, *null_flags, F.lit(seed)))
        .withColumn("_turn", F.explode(F.sequence(F.lit(1), max_rank)))
        .select(*df.columns, sort_key.alias("_wait"))
    )
    return top_per_key(candidates, keys, ["_wait"], size).drop("_wait")
