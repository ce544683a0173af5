"""Tests for fetching history from a paginated source, with the start time and page size sent in each request."""

import json
from datetime import datetime, timedelta
from itertools import pairwise
from uuid import uuid4

import pytest
from pyspark import TaskContext

from sensorlake import cli
from sensorlake.plans.extract import extract_history
from sensorlake.sources.bronze import read_bronze, write_bronze
from sensorlake.sources.history import HistoryPage, fetch_history
from tests.rows import (
    NAN,
    parse_utc,
    bronze,
    create_df,
    make_item,
    make_bronze_row,
    to_sorted_tuples,
)

RUN = parse_utc("2024-03-07")
SINCE = parse_utc("2024-03-05")


def reading(location_id: int, minutes: int, **overrides) -> dict:
    timestamps = {"utc": (SINCE + timedelta(minutes=minutes)).isoformat(), "local": "x"}
    return make_item(
        **{"datetime": timestamps, "locationsId": location_id, "value": minutes}
        | overrides
    )


def stations(spark, *location_ids: int | None):
    return create_df(
        spark, "location_id long", [(location_id,) for location_id in location_ids]
    )


def test_each_page_is_requested_once_with_since_and_limit(spark, tmp_path):
    history = {
        1: [reading(1, minutes) for minutes in range(-50, 100)],
        2: [
            reading(2, 0, value=NAN, coordinates=None),
            reading(2, 1, value=None),
            *[reading(2, 9_999)] * 4,
        ],
        3: [reading(3, -1)],
    }

    def fetch_page(request):
        params = [
            request.location_id,
            request.page,
            request.since.isoformat(),
            request.limit,
        ]
        (tmp_path / f"{uuid4()}.log").write_text(
            json.dumps([*params, TaskContext.get().taskAttemptId()])
        )
        station_items = history[request.location_id]
        recent_items = [
            item
            for item in station_items
            if datetime.fromisoformat(item["datetime"]["utc"]) >= request.since
        ]
        return HistoryPage(
            recent_items[(request.page - 1) * request.limit :][: request.limit],
            len(recent_items),
        )

    landing_path = str(tmp_path / "bronze")
    write_bronze(
        bronze(spark, make_bronze_row("2024-01-01", location_id=9)), landing_path
    )
    page_counts_df = extract_history(
        stations(spark, 1, 2, 3, 1, None),
        fetch_page,
        landing_path,
        RUN,
        days=2,
        limit=5,
    )
    assert to_sorted_tuples(page_counts_df) == [(1, 20), (2, 2)]
    bronze_values = to_sorted_tuples(
        read_bronze(spark, landing_path), "location_id", "measurement_value"
    )
    assert bronze_values == [
        *((1, n) for n in range(100)),
        *[(2, 9_999)] * 4,
        (2, "NaN"),
        (9, 10),
    ]

    requests = sorted(json.loads(log.read_text()) for log in tmp_path.glob("*.log"))
    expected_pages = [*([1, page] for page in range(1, 21)), [2, 1], [2, 2], [3, 1]]
    assert [request[:4] for request in requests] == [
        [*page, SINCE.isoformat(), 5] for page in expected_pages
    ]
    assert len({task_id for _, page, *_, task_id in requests if page == 1}) > 1
    assert (
        len(
            {
                task_id
                for location_id, page, *_, task_id in requests
                if location_id == 1 and page > 1
            }
        )
        > 1
    )


def test_each_connection_requests_a_few_contiguous_station_ranges_in_order(
    spark, tmp_path
):
    def fetch_page(request):
        with (tmp_path / f"{TaskContext.get().taskAttemptId()}.log").open("a") as log:
            print(request.location_id, file=log)
        return HistoryPage([reading(request.location_id, 0)], 1)

    fetched_df = fetch_history(
        stations(spark, *(n * 7 % 300 for n in range(300))),
        fetch_page,
        SINCE,
        5,
        connections=3,
    )
    assert to_sorted_tuples(fetched_df, "location_id") == [
        (location_id,) for location_id in range(300)
    ]
    ids_per_connection = [
        list(map(int, log.read_text().split())) for log in tmp_path.glob("*.log")
    ]
    assert len(ids_per_connection) == 3 and sum(map(len, ids_per_connection)) == 300
    for requested_ids in ids_per_connection:
        gaps = [
            next_id - prev_id
            for prev_id, next_id in pairwise(requested_ids)
            if next_id != prev_id + 1
        ]
        assert (
            requested_ids == sorted(requested_ids)
            and 0 < len(gaps) < 5
            and 75 < len(requested_ids) < 125
        )


@pytest.mark.parametrize(
    "second_page, complaint",
    [
        (None, "unreachable"),
        ([reading(1, -1)], "ignored"),
        ([reading(1, 1)] * 2, "ignored"),
        ([], "short at 0"),
    ],
    ids=["failure", "older item", "overlong page", "short page"],
)
def test_failed_or_invalid_page_aborts_job_without_writing_bronze(
    spark, tmp_path, second_page, complaint
):
    pages = [[reading(1, 0)], second_page]

    def fetch_page(request):
        if pages[request.page - 1] is None:
            raise ConnectionError("unreachable")
        return HistoryPage(pages[request.page - 1], 2)

    with pytest.raises(Exception, match=complaint):
        extract_history(
            stations(spark, 1),
            fetch_page,
            str(tmp_path / "bronze"),
            RUN,
            days=2,
            limit=1,
        )
    assert not (tmp_path / "bronze").exists()


@pytest.mark.parametrize("valid", [0, 1])
def test_url_template_substitutes_all_request_parameters(spark, tmp_path, valid):
    results = [None, make_item("datetime"), *[reading(7, 3)] * valid]
    (tmp_path / "7_2024-03-05T00:00:00Z_9_1").write_text(
        json.dumps({"meta": {"found": len(results)}, "results": results})
    )
    stations(spark, 7).write.parquet(f"{tmp_path}/stations")
    url = tmp_path.as_uri() + "/{location_id}_{since}_{limit}_{page}"
    cli_args = f"--url {url} --landing {tmp_path}/bronze --run-time 2024-03-07 --days 2 --page-size 9"
    cli.main(f"extract-history --stations {tmp_path}/stations {cli_args}".split())
    assert (
        to_sorted_tuples(read_bronze(spark, f"{tmp_path}/bronze"), "batch_id")
        == [("measurements_20240307_000000",)] * valid
    )
    assert (tmp_path / "bronze").exists() == bool(valid)
