"""Streaming jobs that move readings from the source to Gold.

None of these jobs uses a watermark, because backfills of any age must be processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.readings import transform_to_silver
from sensorlake.plans.extract import get_valid_readings
from sensorlake.plans.gold import merge_gold
from sensorlake.schemas import SILVER
from sensorlake.sources.bronze import stream_bronze, write_bronze
from sensorlake.sources.withdrawals import exclude_withdrawn
from sensorlake.streaming.runner import start


def responses_to_bronze(
    responses: DataFrame, landing: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write the valid readings from a stream of ``responses`` to ``landing`` exactly once.

    Each micro-batch is written as a named delivery, so batch jobs can share the same folder.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_bronze(
            get_valid_readings(batch_df), landing, delivery=f"{query_id}-{batch_id}"
        )

    return start(responses.writeStream.foreachBatch(write_batch), checkpoint, every)


def files_to_silver(
    spark: SparkSession,
    landing: str,
    silver: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Watch ``landing`` and append the readings from each new file to Silver exactly once.

    Spark's file sink keeps a log of committed files, and readers of the folder see only those
    files. No other job may write to this ``silver`` path.

    Spark lists files using the caller's session settings, so keep the stream inside
    :func:`~sensorlake.session.with_small_file_listing` for as long as it runs.
    """
    readings = transform_to_silver(stream_bronze(spark, landing)).select(*SILVER.names)
    rebalanced_df = readings.hint("rebalance", "ingest_date")
    writer = rebalanced_df.writeStream.format("parquet").partitionBy("ingest_date")
    return start(writer.options(path=silver, compression="snappy"), checkpoint, every)


def bronze_to_gold(
    bronze: DataFrame, gold: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of Bronze rows into Gold, keeping the first version to arrive for each key.

    Rows are deduplicated against the keys already in Gold, so retrying a micro-batch is idempotent.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_gold(transform_to_silver(batch_df), gold)

    return start(bronze.writeStream.foreachBatch(merge_batch), checkpoint, every)


def files_to_gold(
    spark: SparkSession,
    landing: str,
    gold: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge the files in ``landing`` like :func:`bronze_to_gold`, excluding withdrawn batches.

    Every micro-batch reloads the withdrawal list, so withdrawals made after the stream started also
    apply. A micro-batch that finds an incomplete withdrawal stops the stream and is merged on restart.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_gold(transform_to_silver(exclude_withdrawn(batch_df, landing)), gold)

    bronze_stream = stream_bronze(spark, landing, with_withdrawn=True)
    return start(bronze_stream.writeStream.foreachBatch(merge_batch), checkpoint, every)
