"""Tables maintained incrementally by streaming jobs.

Spark retries a micro-batch if the job stopped while processing it. A retry replaces the first
attempt's output, because no store overwrites data that the same micro-batch reads. A ``day`` is a
UTC date, expressed as days since the epoch.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.operators.ranking import first_per_key
from sensorlake.operators.readings import union_batches
from sensorlake.operators.runs import assign_span_ids
from sensorlake.session import with_batch_tuning
from sensorlake.sources import folders
from sensorlake.sources.partitioned import (
    WriteMode,
    create_empty_df,
    read_parquet,
    write_partitioned,
)

_COMMIT_MARKER_PREFIX = "_increment_"
_DAY_VERSION_PATTERN = re.compile(
    rf"/day=(-?\d+)/version=(\d)/{_COMMIT_MARKER_PREFIX}(\d+)$"
)


@dataclass(frozen=True)
class SnapshotTable:
    """A table of current values that is fully replaced by every micro-batch.

    Versions alternate between two folders, so the previous version stays readable while the next
    is written.
    """

    folder: str
    ddl: str

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest with a batch ID below ``before``."""
        path = self._latest_slot(spark, before)
        return (
            spark.read.schema(self.ddl).parquet(path)
            if path
            else create_empty_df(spark, self.ddl)
        )

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` and commit it as the version for ``batch_id``."""
        spark = df.sparkSession
        previous_path = self._latest_slot(spark, before=batch_id)
        path = f"{self.folder}/{'b' if previous_path and basename(previous_path) == 'a' else 'a'}"
        df.to(StructType.fromDDL(self.ddl)).write.mode("overwrite").parquet(path)
        folders.make_marker(spark, f"{path}/{_COMMIT_MARKER_PREFIX}{batch_id}")

    def _latest_slot(
        self, spark: SparkSession, before: int | None = None
    ) -> str | None:
        paths_by_batch = {
            int(basename(marker).removeprefix(_COMMIT_MARKER_PREFIX)): dirname(marker)
            for marker in folders.glob_paths(
                spark, f"{self.folder}/*/{_COMMIT_MARKER_PREFIX}*"
            )
        }
        eligible_ids = [
            batch_id
            for batch_id in paths_by_batch
            if before is None or batch_id < before
        ]
        return paths_by_batch[max(eligible_ids)] if eligible_ids else None


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that stores layers of changes and returns the latest row per key.

    Layers correspond to the set bits of the upsert count. Every second upsert writes only its own
    rows, and the others compact the newer layers into one. After n upserts, a row has been written
    at most log n times, and a reader merges at most log n layers. A :class:`SnapshotTable` stores
    the count, so each micro-batch becomes visible to readers atomically.
    """

    folder: str
    ddl: str
    keys: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest committed version."""
        upsert_count = self._upserts(spark)
        active_levels = [
            level
            for level in range(upsert_count.bit_length())
            if upsert_count >> level & 1
        ]
        return self._over_layers(create_empty_df(spark, self.ddl), active_levels)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``changes`` must have one row per key."""
        spark = changes.sparkSession
        upsert_count = self._upserts(spark, before=batch_id) + 1
        level = (upsert_count & -upsert_count).bit_length() - 1
        compacted_df = self._over_layers(
            changes.to(StructType.fromDDL(self.ddl)), range(level)
        )
        compacted_df.write.mode("overwrite").parquet(self._layer(level))
        self._index().publish(
            spark.range(upsert_count, upsert_count + 1, numPartitions=1).toDF(
                "upserts"
            ),
            batch_id,
        )

    def _index(self) -> SnapshotTable:
        return SnapshotTable(f"{self.folder}/index", "upserts bigint")

    def _upserts(self, spark: SparkSession, before: int | None = None) -> int:
        (upsert_count,) = self._index().read(spark, before).first() or (0,)
        if upsert_count is None:
            raise ValueError(
                f"{self.folder} is not laid out in layers; start the stream in a new folder"
            )
        return upsert_count

    def _layer(self, level: int) -> str:
        return f"{self.folder}/layers/{level}"

    def _over_layers(self, latest_df: DataFrame, levels: Sequence[int]) -> DataFrame:
        if not levels:
            return latest_df
        stored_layers = (
            latest_df.sparkSession.read.schema(self.ddl).parquet(self._layer(level))
            for level in levels
        )
        layers_with_age = (
            layer.withColumn("_age", F.lit(age))
            for age, layer in enumerate([latest_df, *stored_layers])
        )
        return first_per_key(union_batches(*layers_with_age), self.keys, ["_age"]).drop(
            "_age"
        )


@dataclass(frozen=True)
class DailySummaries:
    """Mergeable aggregates of all data received so far, with one row per ``day`` and ``keys``.

    This replaces watermarked state. A watermark tracks the maximum event time, so a single
    sensor with its clock set ahead would make Spark drop all other sensors' rows as late. This
    store drops nothing, and a micro-batch only rereads the day partitions that it affects.

    ``merged`` returns the aggregate expressions that merge a micro-batch into those partitions, so
    a partition grows with the number of keys, not of micro-batches. Like a :class:`SnapshotTable`,
    each partition alternates between two folders.
    """

    folder: str
    keys: tuple[str, ...]
    merged: Callable[[], list[Column]]

    def add(
        self, new_summaries: DataFrame, batch_id: int, *, onwards: bool = False
    ) -> tuple[list[int], DataFrame]:
        """Merge a micro-batch's ``new_summaries``; return the affected days and all their summaries.

        With ``onwards``, return every stored day starting one day before the earliest affected day.
        """
        spark = new_summaries.sparkSession
        # Safe to collect: there is at most one row per calendar day.
        days = sorted(
            day for (day,) in new_summaries.select("day").distinct().collect()
        )
        schema = self._merge(new_summaries).schema
        prev_versions = self._versions(spark, days, before=batch_id)
        next_versions = {day: 1 - prev_versions.get(day, 1) for day in days}
        if days:
            version = (
                F.col("day")
                .isin([day for day in days if next_versions[day]])
                .cast("int")
            )
            merged_df = self._merge(
                union_batches(new_summaries, self._read(spark, prev_versions, schema))
            )
            partition_cols = ["day", "version"]
            write_partitioned(
                merged_df.withColumn("version", version),
                self.folder,
                partition_cols,
                WriteMode.SAME_PARTITIONS,
            )
            for path in self._paths(next_versions):
                folders.make_marker(spark, f"{path}/{_COMMIT_MARKER_PREFIX}{batch_id}")
        if days and onwards:
            days_to_read = [
                day
                for day in _parse_partition_days(
                    folders.glob_paths(spark, f"{self.folder}/day=*")
                )
                if day >= days[0] - 1
            ]
            next_versions = self._versions(spark, days_to_read, before=batch_id + 1)
        return sorted(next_versions), self._read(spark, next_versions, schema)

    def _merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*self.keys, "day").agg(*self.merged())

    def _versions(
        self, spark: SparkSession, days: list[int], before: int
    ) -> dict[int, int]:
        """Map each of ``days`` to its latest committed version with a batch ID below ``before``, if any."""
        if not days:
            return {}
        day_glob = f"{self.folder}/day={{{','.join(map(str, days))}}}"
        if folders.glob_exists(spark, f"{day_glob}/increment=*"):
            raise ValueError(
                f"{self.folder} is not laid out in versions; start the stream in a new folder"
            )
        markers = folders.glob_paths(
            spark, f"{day_glob}/version=*/{_COMMIT_MARKER_PREFIX}*"
        )
        commits = sorted(
            (
                tuple(map(int, _DAY_VERSION_PATTERN.search(path).groups()))
                for path in markers
            ),
            key=itemgetter(2),
        )
        return {day: version for day, version, batch_id in commits if batch_id < before}

    def _paths(self, versions: Mapping[int, int]) -> list[str]:
        return [
            f"{self.folder}/day={day}/version={version}"
            for day, version in versions.items()
        ]

    def _read(
        self, spark: SparkSession, versions: Mapping[int, int], schema: StructType
    ) -> DataFrame:
        if not versions:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.folder)
        with with_batch_tuning(spark):
            return reader.parquet(*self._paths(versions)).select(*schema.names)


@dataclass(frozen=True)
class IntervalTable:
    """Time intervals per ``key``, from ``start`` to ``end``, partitioned by the ``day`` they end on.

    An interval that crosses midnight also stores a carry-over row, flagged ``continues``, with its
    start and running ``amount``. Any day can be recomputed from the previous day's carry-over rows,
    so the cost of an update does not depend on the length of the history or of the interval.
    """

    folder: str
    key: str
    amount: str
    amount_type: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all intervals, including those that are still open."""
        return read_parquet(spark, self.folder, self._schema()).filter(
            ~F.col("continues")
        )

    def update(
        self,
        segments: DataFrame,
        days: list[int],
        agg_func: Callable[[str], Column],
        max_gap: int,
        min_duration: int = 0,
    ) -> None:
        """Overwrite ``days`` with the intervals formed by merging ``segments`` at most ``max_gap`` apart.

        ``days`` and their ``segments`` are as returned by :meth:`DailySummaries.add` with ``onwards``.
        ``agg_func`` is the aggregate that merges amounts. Bounds and durations are in microseconds,
        and ``max_gap`` must not exceed one day.
        """
        if not days:
            return
        spark = segments.sparkSession
        bound_cols = ("start", "end")
        carryover_df = _read_day_partitions(
            spark, self.folder, [days[0] - 1], self._schema()
        ).filter("continues")
        carryover_df = carryover_df.withColumns(
            {name: F.unix_micros(name) for name in bound_cols}
        )
        running_window = Window.partitionBy(self.key, "span").orderBy("day")
        duration = F.unix_micros("end") - F.unix_micros("start")
        intervals = (
            assign_span_ids(union_batches(segments, carryover_df), [self.key], max_gap)
            .groupBy(self.key, "span", "day")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                agg_func(self.amount).alias(self.amount),
            )
            .select(
                self.key,
                F.timestamp_micros(F.min("start").over(running_window)).alias("start"),
                F.timestamp_micros("end").alias("end"),
                agg_func(self.amount).over(running_window).alias(self.amount),
                F.lead("day").over(running_window).isNotNull().alias("continues"),
                "day",
            )
            .filter(
                (F.col("day") >= days[0])
                & (F.col("continues") | (duration >= min_duration))
            )
        )
        # A placeholder row forces a day partition to be overwritten even if it has no intervals left.
        placeholders = spark.range(0, 1, numPartitions=1).select(
            F.explode(F.lit(days)).alias("day")
        )
        output_df = union_batches(intervals, placeholders).to(self._schema())
        write_partitioned(output_df, self.folder, ["day"], WriteMode.SAME_PARTITIONS)

    def _schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.key} bigint, start timestamp, end timestamp, "
            f"{self.amount} {self.amount_type}, continues boolean, day int"
        )


def _parse_partition_days(partition_paths: list[str]) -> list[int]:
    return sorted(int(basename(path).removeprefix("day=")) for path in partition_paths)


def _read_day_partitions(
    spark: SparkSession, folder: str, days: list[int], schema: StructType
) -> DataFrame:
    """Read the partitions for ``days`` without listing files in any other partition."""
    paths = [
        path for day in days if folders.exists(spark, path := f"{folder}/day={day}")
    ]
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)
