"""Asking the source for each station's latest readings, from the executors."""

from collections.abc import Callable, Iterator, Mapping
from http.client import IncompleteRead
from random import SystemRandom
from time import sleep
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.sources.scratch import materialize

# Takes a station id and returns the response body, or raises if the request failed.
Transport = Callable[[int], str]

# Response bodies per Arrow batch returned to Spark, which bounds a task's memory use.
_BODIES_PER_BATCH = 64

# HTTP statuses of a slow, overloaded or restarting source, and the backoff delays in seconds.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
_RETRY_DELAYS_S = (1, 2, 4, 8)
_MAX_RETRY_AFTER_S = 300


def url_transport(
    url_template: str, headers: Mapping[str, str] | None = None, timeout_s: float = 30
) -> Transport:
    """Return a transport that GETs ``url_template`` with ``{location_id}`` filled in.

    It raises on a timeout or an HTTP status of 400 or above, after any retries by :func:`get_text`.
    """
    return lambda location_id: get_text(
        url_template.format(location_id=location_id), headers, timeout_s
    )


def get_text(url: str, headers: Mapping[str, str] | None, timeout_s: float) -> str:
    """GET ``url`` and return the response body, retrying transient errors a few times.

    A Spark task retry would immediately repeat all of its requests, which an overloaded source would reject.
    Retries use exponential backoff, add jitter to stagger tasks, and honor a ``Retry-After`` in seconds.
    """

    def send_request() -> str:
        with urlopen(
            Request(url, headers=dict(headers or {})), timeout=timeout_s
        ) as response:
            return response.read().decode(response.headers.get_content_charset("utf-8"))

    for delay_s in _RETRY_DELAYS_S:
        try:
            return send_request()
        except (OSError, IncompleteRead) as error:
            if (
                not _is_retryable(error)
                or _get_retry_after_s(error) > _MAX_RETRY_AFTER_S
            ):
                raise
            sleep(
                _get_retry_after_s(error) + SystemRandom().uniform(delay_s / 2, delay_s)
            )
    return send_request()


def _is_retryable(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in _RETRYABLE_STATUSES
    return isinstance(
        getattr(error, "reason", error), TimeoutError | ConnectionError | IncompleteRead
    )


def _get_retry_after_s(error: Exception) -> int:
    retry_after = (
        error.headers.get("Retry-After", "").strip()
        if isinstance(error, HTTPError)
        else ""
    )
    return int(retry_after) if retry_after.isdecimal() else 0


def fetch_station_payloads(
    stations: DataFrame, transport: Transport, connections: int | None = None
) -> DataFrame:
    """Fetch each station's payload and return ``location_id`` with the unparsed ``body``.

    Responses are materialized eagerly, so reading the result never repeats a request and a
    failed request fails the call before anything downstream has run. ``connections`` is the
    maximum number of concurrent requests and defaults to one per core.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _BODIES_PER_BATCH):
                ids = batch["location_id"].slice(offset, _BODIES_PER_BATCH)
                bodies = pa.array(map(transport, ids.to_pylist()), pa.string())
                yield pa.record_batch({"location_id": ids, "body": bodies})

    connections = connections or stations.sparkSession.sparkContext.defaultParallelism
    ids = (
        stations.select("location_id")
        .repartition(connections, "location_id")
        .distinct()
    )
    return materialize(
        ids.mapInArrow(fetch_batches, "location_id bigint, body string"), "responses"
    )
