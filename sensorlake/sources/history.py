"""A Spark data source that fetches the source's paginated reading history on the executors.

A filter on ``measured_at`` is pushed down as the lower bound of every request, so older readings are
never transferred. Each station's first page gives its total item count. The remaining pages are then
distributed across all connections to avoid skew from large stations. Each connection requests
contiguous page ranges in order, so the source can read sequentially instead of seeking for each page.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    Filter,
    GreaterThanOrEqual,
    InputPartition,
    IsNotNull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.functions.times import timestamp_literal
from sensorlake.session import with_filter_pushdown
from sensorlake.sources import folders
from sensorlake.sources.api import get_text
from sensorlake.sources.scratch import materialize

_ITEM_SCHEMA = pa.schema(
    {
        "location_id": pa.int64(),
        "page": pa.int64(),
        "total": pa.int64(),
        "measured_at": pa.timestamp("us", "UTC"),
        "item": pa.string(),
    }
)
# With only one page range per connection, adjacent high-volume stations would share a single connection.
_RUNS_PER_CONNECTION = 4
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_ENCODER = json.JSONEncoder(separators=(",", ":"))


@dataclass(frozen=True)
class HistoryRequest:
    """A request for one ``page`` (1-based) of up to ``limit`` of a station's items at or after ``since``."""

    location_id: int
    since: datetime
    limit: int
    page: int


@dataclass(frozen=True)
class HistoryPage:
    """One page of parsed JSON ``items`` and the ``total`` item count. Ordering is stable across pages."""

    items: Sequence[object]
    total: int


# Returns the requested page, or raises on failure.
HistorySource = Callable[[HistoryRequest], HistoryPage]


def url_history_source(
    template: str, headers: Mapping[str, str] | None = None, timeout_s: float = 30
) -> HistorySource:
    """Return a source that fetches pages with HTTP GET.

    The URL ``template`` is formatted with ``{location_id}``, ``{since}``, ``{limit}`` and ``{page}``.
    The response body must contain the items in ``results`` and the total count in ``meta.found``.
    """

    def fetch_page(request: HistoryRequest) -> HistoryPage:
        params = asdict(request) | {
            "since": request.since.isoformat().replace("+00:00", "Z")
        }
        body = json.loads(get_text(template.format(**params), headers, timeout_s))
        return HistoryPage(body["results"], int(body["meta"]["found"]))

    return fetch_page


def fetch_history(
    stations_df: DataFrame,
    source: HistorySource,
    since: datetime,
    page_size: int,
    connections: int | None = None,
) -> DataFrame:
    """Fetch every station's items at or after ``since``, as JSON ``item`` strings with ``location_id`` and ``page``.

    Responses are materialized eagerly, so a failed request fails this call and reading the result never
    refetches. The call also fails if a page violates the time bound or page size, or is shorter than its
    total implies, e.g. when the source enforces a smaller page size. ``connections`` is the maximum
    number of concurrent requests and defaults to one per core.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one item")
    spark = stations_df.sparkSession
    connections = connections or spark.sparkContext.defaultParallelism

    def fetch_items(pages_df: DataFrame) -> DataFrame:
        partitioned_df = pages_df.distinct().repartitionByRange(
            connections * _RUNS_PER_CONNECTION, "location_id", "page"
        )
        with with_filter_pushdown(spark):
            requests_df = materialize(
                partitioned_df.sortWithinPartitions("location_id", "page"), "requests"
            )
            items_df = _fetch_pages(requests_df, source, page_size, connections)
            return materialize(
                items_df.where(F.col("measured_at") >= timestamp_literal(since)),
                "history",
            )

    first_pages_df = fetch_items(
        stations_df.where("location_id IS NOT NULL").select(
            "location_id", F.lit(1).alias("page")
        )
    )
    multi_page_df = (
        first_pages_df.where(F.col("total") > page_size)
        .select("location_id", "total")
        .distinct()
    )
    if multi_page_df.isEmpty():
        return first_pages_df
    remaining_pages = F.explode(
        F.sequence(F.lit(2), F.ceil(F.col("total") / page_size))
    )
    return first_pages_df.union(
        fetch_items(multi_page_df.select("location_id", remaining_pages.alias("page")))
    )


def _fetch_pages(
    requests_df: DataFrame, source: HistorySource, page_size: int, connections: int
) -> DataFrame:
    """Return the items on the pages listed in the materialized ``requests_df``.

    Its files are assigned round-robin to one task per connection.
    """
    spark = requests_df.sparkSession
    files = sorted(requests_df.inputFiles())
    format_name = f"history_{uuid4().hex}"
    file_groups = [
        files[offset::connections] for offset in range(min(connections, len(files)))
    ]

    # Data source options must be strings, so the class captures the source in a closure.
    class HistoryDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> StructType:
            return from_arrow_schema(_ITEM_SCHEMA)

        def reader(self, schema: StructType) -> DataSourceReader:
            return _PageReader(file_groups, source, page_size)

    spark.dataSource.register(HistoryDataSource)
    return spark.read.format(format_name).load()


@dataclass
class _PageReader(DataSourceReader):
    shares: Sequence[Sequence[str]]
    source: HistorySource
    limit: int
    since: datetime = datetime.min.replace(tzinfo=UTC)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Push down lower bounds on ``measured_at`` and yield the remaining filters for Spark to evaluate.

        The source then applies the time bound, including to items whose timestamp cannot be parsed.
        """
        time_filters = [
            condition
            for condition in filters
            if getattr(condition, "attribute", ()) == ("measured_at",)
        ]
        lower_bounds = [
            condition.value.astimezone(UTC)
            for condition in time_filters
            if isinstance(condition, GreaterThanOrEqual)
        ]
        self.since = max(lower_bounds, default=self.since)
        for condition in filters:
            if not (
                lower_bounds
                and condition in time_filters
                and isinstance(condition, GreaterThanOrEqual | IsNotNull)
            ):
                yield condition

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, self.shares))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for fs, path in map(folders.resolve_arrow_path, partition.value):
            with pq.ParquetFile(path, filesystem=fs) as requests_file:
                for batch in requests_file.iter_batches():
                    for row in batch.to_pylist():
                        yield self._answer(
                            HistoryRequest(**row, since=self.since, limit=self.limit)
                        )

    def _answer(self, request: HistoryRequest) -> pa.RecordBatch:
        page = self.source(request)
        timestamps = list(map(_parse_event_time_micros, page.items))
        since_micros = _to_epoch_micros(request.since)
        if len(timestamps) > request.limit or any(
            ts is not None and ts < since_micros for ts in timestamps
        ):
            raise ValueError(f"the source ignored the bound or the limit of {request}")
        if len(timestamps) < min(
            request.limit, page.total - (request.page - 1) * request.limit
        ):
            raise ValueError(
                f"the source cut {request} short at {len(timestamps)} of {page.total} items; lower the limit"
            )
        constant_columns = (
            np.full(len(timestamps), value)
            for value in (request.location_id, request.page, page.total)
        )
        return pa.record_batch(
            [*constant_columns, timestamps, list(map(_ENCODER.encode, page.items))],
            _ITEM_SCHEMA,
        )


def _parse_event_time_micros(item: object) -> int | None:
    try:
        event_time = datetime.fromisoformat(item["datetime"]["utc"])
    except (KeyError, TypeError, ValueError):
        return None
    return _to_epoch_micros(
        event_time if event_time.tzinfo else event_time.replace(tzinfo=UTC)
    )


def _to_epoch_micros(timestamp: datetime) -> int:
    """Convert to epoch microseconds, which Arrow ingests several times faster than ``datetime`` objects."""
    return (timestamp - _EPOCH) // _MICROSECOND
