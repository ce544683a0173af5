"""Replay a stored table through a streaming job, for example to rebuild the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.session import with_batch_tuning
from sensorlake.sources.scratch import create_scratch_folder

# Number of distinct values sampled to choose micro-batch boundaries.
_SAMPLE_SIZE = 64


def split_into_micro_batches(
    df: DataFrame, order_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive ranges of the non-null column ``order_col``.

    Rows with the same value go to the same micro-batch, so some micro-batches may be empty.
    """
    sample = (
        df.select(order_col).distinct().sort(F.xxhash64(order_col)).limit(_SAMPLE_SIZE)
    )
    values = sorted(row[0] for row in sample.collect())
    boundaries = (
        [values[len(values) * i // num_batches] for i in range(1, num_batches)]
        if values
        else []
    )
    batches = []
    for boundary in boundaries:
        batches.append(df.filter(F.col(order_col) < boundary))
        df = df.filter(F.col(order_col) >= boundary)
    return [*batches, *[df.limit(0)] * (num_batches - len(boundaries) - 1), df]


def replay(job: Callable[..., StreamingQuery], *tables: list[DataFrame]) -> None:
    """Feed ``tables``, each a list of micro-batches, to a ``job`` that takes one stream per table.

    The job is started once per micro-batch and runs until it has caught up, so every run after the
    first resumes from the checkpoint.
    """
    spark = tables[0][0].sparkSession
    input_dirs = [create_scratch_folder(spark, "inbox") for _ in tables]
    for batches in zip(*tables, strict=True):
        streams = []
        for batch_df, input_dir in zip(batches, input_dirs):
            with with_batch_tuning(spark):
                batch_df.write.mode("append").parquet(input_dir)
            streams.append(spark.readStream.schema(batch_df.schema).parquet(input_dir))
        job(*streams).awaitTermination()
