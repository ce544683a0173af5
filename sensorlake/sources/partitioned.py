"""Read and write tables with Hive-style partitioning (one folder per partition value)."""

import logging
import secrets
from collections.abc import Callable, Iterable, Sequence
from enum import Enum
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.session import with_batch_tuning
from sensorlake.sources import folders

_log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's readers skip folders whose name starts with an underscore.
REWRITES_FOLDER = "_rewrites"


class WriteMode(Enum):
    """The existing data that a write replaces, as a Spark (save mode, partition overwrite mode) pair."""

    NOTHING = "append", "static"
    SAME_PARTITIONS = "overwrite", "dynamic"
    EVERYTHING = "overwrite", "static"


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    replace: WriteMode,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``rows`` to a partitioned table, rebalancing to avoid small files and split large partitions."""
    save_mode, overwrite_mode = replace.value
    writer = (
        rows.hint("rebalance", *partition_cols).write.options(
            partitionOverwriteMode=overwrite_mode, **options
        )
        # Skip the _SUCCESS marker so that an empty append leaves the folder unchanged.
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        # By default all applications share a staging folder, so the next commit would publish
        # any files left there by a killed application.
        .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    )
    with with_batch_tuning(rows.sparkSession):
        writer.save(path, file_format, save_mode, partitionBy=list(partition_cols))
    _log.info("wrote to %s, replacing %s", path, replace.name.lower().replace("_", " "))


def rewrite_partitions(
    rows: DataFrame,
    path: str,
    partition_col: str,
    replaced_partitions: Iterable[str] = (),
    **options: str,
) -> None:
    """Replace the partitions present in ``rows`` and empty any others listed in ``replaced_partitions``.

    ``rows`` may be read from the table itself. A failure during staging leaves the table unchanged,
    and an interrupted swap is completed by :func:`recover_rewrites`. The replaced partitions
    are kept under ``_rewrites/<id>/old`` as a backup.
    """
    spark = rows.sparkSession
    rewrite_path = f"{path}/{REWRITES_FOLDER}/{uuid4().hex}"
    write_partitioned(
        rows, f"{rewrite_path}/new", [partition_col], WriteMode.NOTHING, **options
    )
    for name in replaced_partitions:
        folders.make_folder(spark, f"{rewrite_path}/new/{name}")
    folders.make_marker(spark, f"{rewrite_path}/PENDING")
    _commit_rewrite(spark, rewrite_path, path)


def recover_rewrites(spark: SparkSession, path: str) -> None:
    """Complete any table rewrite that was interrupted while swapping partitions."""
    for marker in folders.glob_paths(spark, f"{path}/{REWRITES_FOLDER}/*/PENDING"):
        _log.warning("finishing the interrupted rewrite in %s", dirname(marker))
        _commit_rewrite(spark, dirname(marker), path)


def _commit_rewrite(spark: SparkSession, rewrite_path: str, path: str) -> None:
    """Move the remaining staged partitions into the table. Safe to retry after a failure at any point."""
    for staged_path in folders.glob_paths(spark, f"{rewrite_path}/new/*=*"):
        target_path = f"{path}/{basename(staged_path)}"
        if folders.exists(spark, target_path):
            folders.move(
                spark, target_path, f"{rewrite_path}/old/{basename(staged_path)}"
            )
        folders.move(spark, staged_path, target_path)
    folders.move(spark, f"{rewrite_path}/PENDING", f"{rewrite_path}/DONE")
    _log.info("rewrote %s; what it replaced is kept in %s/old", path, rewrite_path)


def write_if_not_empty(rows: DataFrame, sink: Callable[[DataFrame], None]) -> bool:
    """Pass ``rows`` to ``sink`` unless it is empty, and return whether it was written.

    This prevents an overwrite with an empty result from wiping a table.
    """
    # Unlike isEmpty, take starts with a single partition and stops at the first row.
    if not rows.select(F.lit(1)).take(1):
        _log.info("there are no rows to write")
        return False
    sink(rows)
    return True


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table in schema column order, or return an empty DataFrame if it does not exist yet.

    If ``partitions`` is given, file listing is limited to those folders.
    """
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    if folders.glob_exists(spark, f"{path}/{REWRITES_FOLDER}/*/PENDING"):
        raise RuntimeError(
            f"a rewrite of {path} is unfinished; running its job again will complete it"
        )
    reader, paths = spark.read.schema(schema), [path]
    if partitions is not None:
        reader = reader.option("basePath", path)
        paths = [
            folder
            for name in partitions
            if folders.exists(spark, folder := f"{path}/{name}")
        ]
    with with_batch_tuning(spark):
        return (
            reader.parquet(*paths).select(*schema.names)
            if paths
            else create_empty_df(spark, schema)
        )


def get_partition_folders(rows: DataFrame, partition_col: str) -> list[str]:
    """Return the partition folder names for ``rows``. Values must be dates or strings that need no escaping."""
    values = rows.select(F.col(partition_col).cast("string")).distinct().collect()
    return sorted(f"{partition_col}={value or NULL_PARTITION}" for (value,) in values)


def prune_to_ingest_dates(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the ``ingest_date`` values present in ``reference_df``, including null.

    At most one date per partition is collected. Filtering on them as literals enables partition pruning.
    """
    ingest_day = F.unix_date("ingest_date")
    days = {row[0] for row in reference_df.select(ingest_day).distinct().collect()}
    return df.filter(
        ingest_day.isin(sorted(days - {None}))
        | (ingest_day.isNull() & F.lit(None in days))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
