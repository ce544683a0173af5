"""Silver layer: all landed readings with a parsed timestamp, stored as Parquet and partitioned by UTC date."""

from collections.abc import Iterable
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import SILVER
from sensorlake.sources import folders
from sensorlake.sources.partitioned import (
    REWRITES_FOLDER,
    WriteMode,
    read_parquet,
    rewrite_partitions,
    write_if_not_empty,
    write_partitioned,
)

# Tracks the batches already merged into Gold. Stored inside Silver so that a rebuild clears it.
MERGED_BATCHES_FOLDER = "_merged"

# Name prefixes allowed in a Silver folder: date partitions, Silver's metadata and Spark writer artifacts.
_ALLOWED_ENTRY_PREFIXES = (
    "ingest_date=",
    MERGED_BATCHES_FOLDER,
    REWRITES_FOLDER,
    "_SUCCESS",
    "_temporary",
    ".",
)


def write_silver(readings_df: DataFrame, path: str) -> bool:
    """Overwrite all of Silver unless ``readings_df`` is empty, and return whether it was overwritten."""
    return write_if_not_empty(
        readings_df, lambda df: _write(df, path, WriteMode.EVERYTHING)
    )


def append_silver(readings_df: DataFrame, path: str) -> None:
    """Append ``readings_df`` to Silver without modifying existing files."""
    _write(readings_df, path, WriteMode.NOTHING)


def rewrite_silver(
    readings_df: DataFrame, path: str, replaced_partitions: Iterable[str]
) -> None:
    """Rewrite ``replaced_partitions`` with ``readings_df``, which may be read from Silver itself."""
    rewrite_partitions(
        readings_df.select(*SILVER.names),
        path,
        "ingest_date",
        replaced_partitions,
        compression="snappy",
    )


def read_silver(
    spark: SparkSession, path: str, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read Silver, optionally limited to ``partitions``. ``ingest_date`` is derived from the folder names."""
    return read_parquet(spark, path, SILVER, partitions)


def read_staging(
    spark: SparkSession, path: str, view: str = "staging_readings"
) -> DataFrame:
    """Register Silver as a temporary ``view`` without copying it, and return the DataFrame.

    The view includes every partition that exists at the time of the call.
    """
    staging_df = read_silver(spark, path)
    staging_df.createOrReplaceTempView(view)
    return staging_df


def register_staging_table(spark: SparkSession, path: str, table: str) -> None:
    """Register Silver as an external ``table`` that any session can query, and sync its partitions.

    This is idempotent and copies no files. Raises ``ValueError`` if the table already points to another
    location. A session that has already read the table needs ``REFRESH TABLE`` to see later writes.
    """
    folders.make_folder(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({SILVER.toDDL()}) "
        "USING parquet PARTITIONED BY (ingest_date) LOCATION :path",
        {"table": table, "path": folders.qualify_path(spark, path)},
    )
    table_metadata = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table)", {"table": table}
    ).collect()
    location = next(
        row.data_type for row in table_metadata if row.col_name == "Location"
    )
    if folders.qualify_path(spark, location) != folders.qualify_path(spark, path):
        raise ValueError(f"the table {table} already stands for {location}")
    spark.sql("REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS", {"table": table})


def validate_silver_folder(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains unexpected entries, e.g. because it is mistyped or holds a streaming sink's log."""
    for entry in folders.glob_paths(spark, f"{path}/*"):
        if not basename(entry).startswith(_ALLOWED_ENTRY_PREFIXES):
            raise ValueError(
                f"{path} is not a Silver folder for batch jobs: it holds {entry}"
            )


def _write(readings_df: DataFrame, path: str, mode: WriteMode) -> None:
    validate_silver_folder(readings_df.sparkSession, path)
    silver_df = readings_df.select(*SILVER.names)
    write_partitioned(silver_df, path, ["ingest_date"], mode, compression="snappy")
