"""Helper for starting streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start ``writer``, resuming from its ``checkpoint``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes all available data and terminates, which suits scheduled runs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
