"""Select the first row, or the top N rows, per key.

Both operators reduce each input partition before the shuffle, so a hot key with a third of all
rows costs its reducer no more than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Up to this rank, Spark applies the limit to each partition before the window's shuffle.
_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep each key's row with the lowest ``order``, optionally counting the key's rows.

    Columns not named in ``order`` break any remaining ties. This is an aggregation, so it
    also works on streaming DataFrames.
    """
    order_cols = {expr for expr in order if isinstance(expr, str)}
    sort_struct = F.struct(
        *order, *(name for name in rows.columns if name not in {*keys, *order_cols})
    )
    count_cols = [count_as] if count_as else []
    first_rows = rows.groupBy(*keys).agg(
        F.min(sort_struct).alias("_first"),
        *(F.count("*").alias(name) for name in count_cols)
    )
    output_cols = (
        name if name in keys else F.col("_first")[name].alias(name)
        for name in rows.columns
    )
    return first_rows.select(*output_cols, *count_cols)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep each key's first ``limit`` rows by ``order``, numbered from 1 as ``seq_no``."""

    def keep_top(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("seq_no", row_number).filter(
            F.col("seq_no") <= limit
        )

    if limit > int(rows.sparkSession.conf.get(_GROUP_LIMIT_CONFIG_KEY)):
        rows = keep_top(
            rows.withColumn("_split", F.spark_partition_id()), *keys, "_split"
        )
        rows = rows.drop("_split", "seq_no")
    return keep_top(rows, *keys)
