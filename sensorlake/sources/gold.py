"""Gold layer: merged readings, stored as Parquet and partitioned by ``ingest_date``.

Gold supports one writer at a time. Unlike Silver it cannot be rebuilt, so it is never overwritten
in place: :func:`rewrite_gold` stages the new partitions first and then swaps them in.

Most rows are stored in the partition of their UTC event date. A small index lists the other event days
in each partition, so a merge can prune irrelevant partitions. Each entry includes a digest of the
partition's file names, so a partition modified externally is reindexed before use.
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date
from posixpath import basename

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import to_epoch_day
from sensorlake.schemas import GOLD
from sensorlake.sources import folders
from sensorlake.sources.partitioned import (
    WriteMode,
    recover_rewrites,
    read_parquet,
    rewrite_partitions,
    write_partitioned,
)

_MISPARTITIONED_INDEX_PATH = "_strays/index.json"
_DATE_FOLDER_GLOB = "ingest_date=*"
_EPOCH = date(1970, 1, 1)

# Matches the task and file numbers in a file name. The rest is shared by all files from the same write.
_FILE_NUMBER_PATTERN = r"^part-\d+|[.-]c\d+\..*$"


def create_gold(spark: SparkSession, path: str, table: str | None = None) -> None:
    """Prepare Gold for writing: create it if missing and recover any interrupted rewrite.

    If ``table`` is given, also register Gold in the catalog under that name.
    """
    folders.make_folder(spark, path)
    recover_rewrites(spark, path)
    if table:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({GOLD.toDDL()}) "
            "USING parquet PARTITIONED BY (ingest_date) LOCATION :path",
            {"table": table, "path": path},
        )


def refresh_gold_table(spark: SparkSession, table: str) -> None:
    """Refresh the catalog table so that queries see newly written partitions and files."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def read_gold_table(spark: SparkSession, table: str) -> DataFrame:
    """Read Gold from the catalog, restoring schema order since the catalog puts the partition column last."""
    return spark.table(table).select(*GOLD.names)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read Gold in schema column order, or return an empty DataFrame if it does not exist yet."""
    return read_parquet(spark, path, GOLD)


def event_day() -> Column:
    """Return the UTC epoch day of a row. All days before 1970 map to day -1, which has no lower bound.

    Spark rebases old timestamps to the Julian calendar for Parquet, which can shift a filter bound.
    """
    return F.greatest(to_epoch_day("utc_timestamp"), F.lit(-1))


def read_gold_days(spark: SparkSession, path: str, days: Collection[int]) -> DataFrame:
    """Read only the partitions that may contain rows whose :func:`event_day` is in ``days``."""
    target_days = {*days, None}
    partitions = [
        name
        for name, extra_days in _update_index(spark, path).items()
        if target_days & {_parse_folder_day(name), *extra_days}
    ]
    return read_parquet(spark, path, GOLD, partitions)


def list_date_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the folder names of all Gold date partitions."""
    return list(map(basename, folders.glob_paths(spark, f"{path}/{_DATE_FOLDER_GLOB}")))


def extract_write_id(file_name: Column | str = "_metadata.file_name") -> Column:
    """Extract the ID of the write that produced a Gold file, by default the row's source file."""
    return F.regexp_replace(file_name, _FILE_NUMBER_PATTERN, "")


def read_appended_rows(snapshot_df: DataFrame, path: str) -> DataFrame:
    """Return the rows appended to Gold since the scan ``snapshot_df`` was created."""
    current_df = read_gold(snapshot_df.sparkSession, path)
    if not is_file_scan(snapshot_df):
        return current_df
    # Reuse the scan's file listing to get the names without opening any files.
    write_ids = {
        re.sub(_FILE_NUMBER_PATTERN, "", basename(file))
        for file in snapshot_df.inputFiles()
    }
    return current_df.filter(~extract_write_id().isin(sorted(write_ids)))


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is backed by files, which is false if Gold did not exist when it was read."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True


def append_gold(df: DataFrame, path: str, *, under_utc_dates: bool = False) -> None:
    """Append ``df`` to Gold unchanged.

    Set ``under_utc_dates`` to skip an indexing scan when every row's ``ingest_date`` is its UTC event date.
    """
    spark = df.sparkSession
    mispartitioned_days = _update_index(spark, path) if under_utc_dates else None
    write_partitioned(df.select(*GOLD.names), path, ["ingest_date"], WriteMode.NOTHING)
    _update_index(spark, path, mispartitioned_days)


def rewrite_gold(
    df: DataFrame, path: str, replaced_partitions: Iterable[str] = ()
) -> None:
    """Replace the partitions present in ``df`` and empty any others listed in ``replaced_partitions``.

    ``df`` may be read from Gold itself. After an interruption, the next :func:`create_gold` leaves Gold
    either unchanged or fully rewritten.
    """
    rewrite_partitions(df.select(*GOLD.names), path, "ingest_date", replaced_partitions)
    _update_index(df.sparkSession, path)


def _update_index(
    spark: SparkSession, path: str, known_days: dict[str, list[int]] | None = None
) -> dict[str, list[int]]:
    """Update the index and return the mispartitioned event days in each partition.

    Changed partitions are rescanned unless ``known_days`` is given.
    """
    try:
        stored_index = json.loads(
            folders.read_text(spark, f"{path}/{_MISPARTITIONED_INDEX_PATH}")
        )
    except json.JSONDecodeError:
        stored_index = {}
    digests = folders.get_listing_digests(spark, f"{path}/{_DATE_FOLDER_GLOB}")
    days_by_partition = {
        name: entry["days"]
        for name, entry in stored_index.items()
        if entry["files"] == digests.get(name)
    }
    if changed_partitions := sorted(digests.keys() - days_by_partition.keys()):
        updated_days = (
            _find_mispartitioned_days(spark, path, changed_partitions)
            if known_days is None
            else known_days
        )
        days_by_partition |= {
            name: updated_days.get(name, []) for name in changed_partitions
        }
        index = {
            name: {"files": digests[name], "days": days}
            for name, days in days_by_partition.items()
        }
        folders.write_text(
            spark,
            f"{path}/{_MISPARTITIONED_INDEX_PATH}",
            json.dumps(index, sort_keys=True),
        )
    return days_by_partition


def _find_mispartitioned_days(
    spark: SparkSession, path: str, partitions: list[str]
) -> dict[str, list[int]]:
    """Return the event days in each partition that differ from its partition date.

    The collect is safe because the number of distinct (partition, day) pairs is bounded by the date range.
    """
    df = read_parquet(spark, path, GOLD, partitions)
    days_by_partition = defaultdict(list)
    mispartitioned_df = df.filter(
        event_day() != F.greatest(F.unix_date("ingest_date"), F.lit(-1))
    )
    for ingest_date, day in (
        mispartitioned_df.select(F.col("ingest_date").cast("string"), event_day())
        .distinct()
        .collect()
    ):
        days_by_partition[f"ingest_date={ingest_date}"].append(day)
    return days_by_partition


def _parse_folder_day(folder: str) -> int | None:
    """Return a partition's epoch day, or None for a null or unparseable date so that it is never pruned."""
    try:
        return max((date.fromisoformat(folder.rpartition("=")[2]) - _EPOCH).days, -1)
    except ValueError:
        return None
