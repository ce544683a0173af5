"""Spark session setup and performance tuning.

These settings never affect results, and values already set on the session always take precedence.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder that leaves the master to be set by ``spark-submit``."""
    # Capturing the Python call site of every column expression triples the time to build a plan.
    return SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose partitions AQE must not coalesce.

    Uses the session's shuffle partition count if it is explicitly set. Spark's default is far
    too high for a single machine and too low for a large cluster.
    """
    configured = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    )
    if configured:
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(4 * cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


def with_batch_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune file listing, joins and writes for the duration of a ``with`` block."""
    cores = spark.sparkContext.defaultParallelism
    settings = {
        # The default INT96 timestamps have no statistics, so time filters cannot skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # By default, listing 10,000 small files takes 10,000 tasks.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
        # By default, a few megabytes of well-compressed rows are read by one task.
        "spark.sql.files.openCostInBytes": "512KB",
        # A small write to many partitions is latency-bound, so spread it across idle cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    }
    return _with_default_conf(spark, settings)


def with_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files when it finishes instead of waiting for garbage collection."""
    return _with_default_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def with_small_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List files without block locations, as tasks that read many small files cannot use data locality."""
    return _with_default_conf(spark, {"spark.sql.sources.ignoreDataLocality": "true"})


def with_filter_pushdown(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable filter pushdown for Python data sources."""
    return _with_default_conf(
        spark, {"spark.sql.python.filterPushdown.enabled": "true"}
    )


def with_stateful_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the settings for starting a stateful streaming query. Its checkpoint retains them."""
    settings = {
        _SHUFFLE_PARTITIONS_KEY: str(get_task_count(spark)),
        # By default, all state has to fit in the executors' heaps.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return _with_default_conf(spark, settings)


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
