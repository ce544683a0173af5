"""A bucketed, sorted copy of Gold's keys that a merge can join against without a shuffle.

It is partitioned by ``piece``, which identifies the files that one write added to one Gold partition.
Files are immutable, so each piece is copied once, when a merge first needs it. A rewrite creates new
pieces and the old ones are no longer read, so the copy stays consistent with Gold regardless of the writer.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.schemas import READING_KEY
from sensorlake.session import with_batch_tuning
from sensorlake.sources import folders
from sensorlake.sources.gold import is_file_scan, extract_write_id


@contextmanager
def bucketed_keys(stored: DataFrame, gold: str, buckets: int) -> Iterator[DataFrame]:
    """Yield the bucketed keys of ``stored``, valid until the ``with`` block exits.

    ``stored`` must be a scan of whole partitions of ``gold``.
    """
    spark = stored.sparkSession
    keys_df = stored.select(*READING_KEY)
    if not is_file_scan(stored):
        yield keys_df
        return
    folder = folders.qualify_path(spark, f"{gold}/_keys/{buckets}")
    table = f"gold_keys_{uuid4().hex}"
    folders.make_folder(spark, folder)
    key_columns = ", ".join(READING_KEY)
    spark.sql(
        f"CREATE TABLE {table} ({keys_df.schema.toDDL()}, piece string) USING parquet PARTITIONED BY (piece) "
        f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {buckets:d} BUCKETS LOCATION :folder",
        {"folder": folder},
    )
    try:
        partition_ids = _copy_key_partitions(stored, table, folder, buckets)
        yield spark.table(table).filter(F.col("piece").isin(partition_ids)).drop(
            "piece"
        )
    finally:
        spark.sql(f"DROP TABLE {table}")


def _copy_key_partitions(
    stored: DataFrame, table: str, folder: str, buckets: int
) -> list[str]:
    """Ensure ``table`` has a partition for every ``piece`` in ``stored``, and return the partition IDs."""
    spark = stored.sparkSession
    file_col = F.col("_metadata.file_path")
    partition_col = F.md5(
        F.concat_ws(
            "/", "ingest_date", extract_write_id(F.substring_index("file", "/", -1))
        )
    )
    # The partition ID is expensive, so compute it per file rather than per row.
    partition_by_file = dict(
        stored.select(file_col.alias("file"), "ingest_date")
        .distinct()
        .select("file", partition_col)
        .collect()
    )
    markers = {
        name: f"{folder}/piece={name}/_COMPLETE" for name in partition_by_file.values()
    }
    # Partial output from an interrupted copy remains after a retry. The duplicate keys are harmless.
    if missing_partitions := {
        name for name, marker in markers.items() if not folders.exists(spark, marker)
    }:
        files_to_copy = {
            path: name
            for path, name in partition_by_file.items()
            if name in missing_partitions
        }
        lookup_df = spark.createDataFrame(
            pa.table(
                {"file": list(files_to_copy), "piece": list(files_to_copy.values())}
            )
        )
        keys_df = stored.filter(file_col.isin(list(files_to_copy))).select(
            *READING_KEY, file_col.alias("file")
        )
        keys_df = keys_df.join(F.broadcast(lookup_df), "file")
        with with_batch_tuning(spark):
            keys_df.select(*READING_KEY, "piece").distinct().repartition(
                buckets, *READING_KEY
            ).write.insertInto(table)
        for name in missing_partitions:
            folders.make_marker(spark, markers[name])
    if markers:
        partition_specs = " ".join(f"PARTITION (piece = '{name}')" for name in markers)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
    return list(markers)
