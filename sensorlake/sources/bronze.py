"""Bronze layer: validated readings stored as JSON, exactly as they were landed.

A landing folder holds two kinds of files:

* ``batch_id=<batch>/delivery=<id>/part-*.json``: JSON Lines, written by this library;
* ``<batch>.json``, at any depth: one JSON array of records, uploaded by a collector.
"""

from posixpath import basename, dirname
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from sensorlake.functions.documents import parse_record_array
from sensorlake.schemas import BRONZE, FLAT_READING
from sensorlake.session import with_batch_tuning
from sensorlake.sources import folders
from sensorlake.sources.archive import unescape_file_name
from sensorlake.sources.partitioned import (
    NULL_PARTITION,
    WriteMode,
    create_empty_df,
    write_if_not_empty,
    write_partitioned,
)
from sensorlake.sources.withdrawals import exclude_withdrawn

Reader = DataFrameReader | DataStreamReader

_STORED_SCHEMA = StructType([*BRONZE, StructField("delivery", StringType())])
_BATCH_FOLDER_GLOB = "batch_id=*"
_DELIVERY_FILE_PATTERN = r"/batch_id=[^/]+/delivery=[^/]+/[^/]+\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_COMPLETE_FILE_SUFFIX = ".json"
_OMIT_NULLS = {"ignoreNullFields": "true"}


def encode_json(readings: DataFrame) -> DataFrame:
    """Serialize each reading to the JSON ``record`` stored in Bronze, omitting null coordinates."""
    record = F.to_json(F.struct(*FLAT_READING.names), _OMIT_NULLS)
    return readings.select("batch_id", record.alias("record"))


def write_bronze(
    readings: DataFrame, landing_path: str, delivery: str | None = None
) -> bool:
    """Write ``readings`` to Bronze, partitioned by ``batch_id``, and return whether there were any.

    By default each call creates a new delivery, so two runs in the same second cannot overwrite each
    other. Passing ``delivery`` makes the call idempotent: each batch's folder is written atomically
    and a retry adds only the missing ones, so a stream reads each row exactly once.
    """

    def write_delivery(df: DataFrame) -> None:
        df = df.select(*BRONZE.names, F.lit(delivery or uuid4().hex).alias("delivery"))
        write_mode = WriteMode.SAME_PARTITIONS if delivery else WriteMode.NOTHING
        if delivery and (
            existing_batch_ids := _list_delivery_batch_ids(
                df.sparkSession, landing_path, delivery
            )
        ):
            df = df.filter(
                ~F.coalesce("batch_id", F.lit(NULL_PARTITION)).isin(existing_batch_ids)
            )
        write_partitioned(
            df,
            landing_path,
            ["batch_id", "delivery"],
            write_mode,
            "json",
            **_OMIT_NULLS,
        )

    return write_if_not_empty(readings, write_delivery)


def read_bronze(
    spark: SparkSession, landing_path: str, *, with_withdrawn: bool = False
) -> DataFrame:
    """Read Bronze, excluding withdrawn batches by default. A missing folder or malformed file yields no rows."""
    if not folders.exists(spark, landing_path):
        return create_empty_df(spark, BRONZE)
    with with_batch_tuning(spark):
        readings = _read_uploads(spark.read, landing_path)
        if folders.glob_exists(spark, f"{landing_path}/{_BATCH_FOLDER_GLOB}"):
            readings = readings.unionByName(_read_deliveries(spark.read, landing_path))
    return readings if with_withdrawn else exclude_withdrawn(readings, landing_path)


def stream_bronze(
    spark: SparkSession, landing_path: str, *, with_withdrawn: bool = False
) -> DataFrame:
    """Like :func:`read_bronze`, but stream existing and future files, reading each file once.

    Only batches that are already withdrawn at the time of the call are excluded.
    """
    folders.make_folder(spark, landing_path)
    # The default maxFileAge ignores files a week older than the newest, which would skip restored files.
    upload_reader, delivery_reader = (
        spark.readStream.option("maxFileAge", "36500d") for _ in range(2)
    )
    deliveries = _read_deliveries(
        delivery_reader.option("ignoreMissingFiles", "true"), landing_path
    )
    readings = _read_uploads(upload_reader, landing_path).unionByName(deliveries)
    return readings if with_withdrawn else exclude_withdrawn(readings, landing_path)


def read_matching_deliveries(
    spark: SparkSession, landing_path: str, delivery_glob: str
) -> DataFrame:
    """Read the deliveries whose names match ``delivery_glob``, including withdrawn readings."""
    partition_glob = f"{_BATCH_FOLDER_GLOB}/delivery={delivery_glob}"
    if not folders.glob_exists(spark, f"{landing_path}/{partition_glob}"):
        return create_empty_df(spark, BRONZE)
    return _read_deliveries(spark.read, landing_path, partition_glob)


def read_landing_files(reader: Reader, landing_path: str) -> DataFrame:
    """Read the ``file_path`` and ``content`` of every collector upload, including incomplete ones.

    Returns a batch or streaming DataFrame, depending on ``reader``.
    """
    # The text source can read whole files too, but takes four times as long to open each.
    file_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    return (
        file_reader.load(landing_path)
        .filter(~F.col("_metadata.file_path").rlike(_DELIVERY_FILE_PATTERN))
        .select(F.col("path").alias("file_path"), F.col("content").cast("string"))
    )


def is_upload_complete() -> Column:
    """Check whether ``file_path`` has its final suffix. Collectors upload under a temporary name."""
    return F.col("file_path").endswith(_COMPLETE_FILE_SUFFIX)


def parse_file_records() -> Column:
    """Parse the readings in a file's ``content``. A truncated file yields null, not a partial result."""
    return parse_record_array("content", FLAT_READING)


def _list_delivery_batch_ids(
    spark: SparkSession, landing_path: str, delivery: str
) -> list[str]:
    delivery_paths = folders.glob_paths(
        spark, f"{landing_path}/{_BATCH_FOLDER_GLOB}/delivery={delivery}"
    )
    return [
        unquote(basename(dirname(path)).removeprefix("batch_id="))
        for path in delivery_paths
    ]


def _read_uploads(reader: Reader, landing_path: str) -> DataFrame:
    """Read completed collector uploads, deriving each reading's ``batch_id`` from its file name."""
    files = read_landing_files(
        reader.option("pathGlobFilter", f"*{_COMPLETE_FILE_SUFFIX}"), landing_path
    )
    file_name = unescape_file_name(F.substring_index("file_path", "/", -1))
    batch_id = F.left(file_name, F.length(file_name) - len(_COMPLETE_FILE_SUFFIX))
    return files.select(
        batch_id.alias("batch_id"), F.inline(parse_file_records())
    ).select(*BRONZE.names)


def _read_deliveries(
    reader: Reader, landing_path: str, partition_glob: str = _BATCH_FOLDER_GLOB
) -> DataFrame:
    df = (
        reader.schema(_STORED_SCHEMA)
        .option("basePath", landing_path)
        .json(f"{landing_path}/{partition_glob}")
    )
    return df.select(*BRONZE.names)
