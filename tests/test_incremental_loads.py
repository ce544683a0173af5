"""Tests for incremental loads based on change sets and the run ledger."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from sensorlake import schemas
from sensorlake.plans import lake as flow
from sensorlake.plans import ledger
from sensorlake.plans.lake import Lake, load, load_changes
from sensorlake.sources.bronze import read_bronze
from sensorlake.sources.gold import append_gold, read_gold, read_appended_rows
from sensorlake.sources.silver import read_silver
from tests.rows import (
    parse_utc,
    make_response_body,
    bronze,
    get_file_mtimes,
    create_df,
    gold,
    make_item,
    make_bronze_row,
    merged,
    inject_failure,
    to_sorted_tuples,
)

RUN_TIME = parse_utc("2024-02-01")
FIRST_BATCH = [
    make_bronze_row("2024-01-01"),
    make_bronze_row("2024-01-02"),
    make_bronze_row("junk"),
]
SECOND_BATCH = [
    make_bronze_row(timestamp, 5.0, batch_id="b2")
    for timestamp in ("2024-01-02", "2024-01-03", "2024-01-03")
]


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


def read_silver_and_gold(spark, lake):
    return to_sorted_tuples(read_silver(spark, lake.silver)), to_sorted_tuples(
        read_gold(spark, lake.gold)
    )


def test_new_batch_scans_only_affected_partitions(spark, lake):
    load_changes(bronze(spark, *FIRST_BATCH), lake, RUN_TIME)
    # Corrupt the unaffected partition's files so that any job that reads them fails.
    for file in Path(lake.root).glob("*/ingest_date=2024-01-01/*.parquet"):
        file.write_bytes(b"unreadable")
    changes_df = load_changes(
        bronze(spark, *FIRST_BATCH, *SECOND_BATCH), lake, RUN_TIME
    )
    assert to_sorted_tuples(changes_df) == [
        (date(2024, 1, 2), 1),
        (date(2024, 1, 3), 2),
    ]
    assert to_sorted_tuples(
        read_gold(spark, lake.gold).filter("ingest_date > '2024-01-01'"),
        "measurement_value",
    ) == [(5,), (10,)]

    mtimes_before = get_file_mtimes(lake.root)
    for rows in ([*SECOND_BATCH, *FIRST_BATCH], []):
        assert load_changes(bronze(spark, *rows), lake, RUN_TIME).isEmpty()
    assert get_file_mtimes(lake.root) == mtimes_before


def test_incremental_load_matches_full_load_after_failure_and_late_rows(
    spark, lake, tmp_path
):
    all_rows = [
        *FIRST_BATCH,
        *SECOND_BATCH,
        FIRST_BATCH[0],
        make_bronze_row("2023-05-05"),
    ]
    full_load_lake = Lake(str(tmp_path / "whole"))
    load_changes(bronze(spark, *FIRST_BATCH), lake, RUN_TIME)
    with inject_failure(flow, "merge_gold"):
        load_changes(bronze(spark, *FIRST_BATCH, *SECOND_BATCH), lake, RUN_TIME)
    changes_df = load_changes(bronze(spark, *all_rows), lake, RUN_TIME)
    assert [added_count for _, added_count in to_sorted_tuples(changes_df)] == [
        1,
        1,
        0,
        0,
    ]
    load(bronze(spark, *all_rows), full_load_lake, RUN_TIME)
    assert read_silver_and_gold(spark, lake) == read_silver_and_gold(
        spark, full_load_lake
    )

    load(bronze(spark, *FIRST_BATCH), lake, RUN_TIME)
    load_changes(bronze(spark, *all_rows), lake, RUN_TIME)
    assert read_silver_and_gold(spark, lake) == read_silver_and_gold(
        spark, full_load_lake
    )


def test_read_appended_rows_skips_preexisting_files(spark, lake):
    append_gold(gold(spark, merged(parse_utc("2024-01-01"))), lake.gold)
    snapshot_df = read_gold(spark, lake.gold)
    existing_files = [*Path(lake.gold).glob("*/*.parquet")]
    append_gold(gold(spark, merged(parse_utc("2024-01-01 01:00"), 7.0)), lake.gold)
    # Corrupt the preexisting files so that any job that reads them fails.
    for file in existing_files:
        file.write_bytes(b"unreadable")
    assert to_sorted_tuples(
        read_appended_rows(snapshot_df, lake.gold), "measurement_value"
    ) == [(7,)]


RUN_START_TIMES = [
    RUN_TIME,
    RUN_TIME + timedelta(microseconds=5),
    *(RUN_TIME + timedelta(hours=n) for n in (1, 2, 3)),
]
RESPONSES = [
    (
        1,
        RUN_START_TIMES[0],
        1,
        200,
        make_response_body(
            make_item(),
            make_item(sensorsId=1),
            make_item(sensorsId=1),
            make_item("value"),
            5,
        ),
    ),
    (
        2,
        RUN_START_TIMES[0],
        2,
        200,
        make_response_body(make_item(datetime={"utc": "soon", "local": "x"})),
    ),
    (
        3,
        RUN_START_TIMES[1],
        1,
        200,
        make_response_body(make_item(sensorsId=1), make_item(sensorsId=2)),
    ),
    (4, RUN_START_TIMES[2], 1, 500, make_response_body(make_item(sensorsId=3))),
    (5, RUN_START_TIMES[3], 1, 200, "<html>"),
    (
        6,
        RUN_START_TIMES[4],
        1,
        200,
        make_response_body(
            make_item(sensorsId=2), make_item(sensorsId=3), make_item(sensorsId=4)
        ),
    ),
]
EXPECTED_LEDGER_ENTRIES = [
    (start, *counts)
    for start, counts in zip(
        RUN_START_TIMES, [(4, 2, 1, 1), (2, 0, 0, 1), (0,) * 4, (0,) * 4, (3, 0, 0, 2)]
    )
]


def load_runs(spark, lake, responses):
    ledger.load_runs(create_df(spark, schemas.RESPONSES, responses), lake, RUN_TIME)


def assert_loaded_once(spark, lake):
    assert to_sorted_tuples(ledger.read_ledger(spark, lake)) == EXPECTED_LEDGER_ENTRIES
    assert read_bronze(spark, lake.landing).count() == 9
    assert list(map(len, read_silver_and_gold(spark, lake))) == [
        8,
        1 + sum(entry[-1] for entry in EXPECTED_LEDGER_ENTRIES),
    ]


def test_ledger_records_each_run_once_including_runs_in_same_second(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(ledger, "RUNS_PER_PASS", 2)
    append_gold(gold(spark, merged(parse_utc("2024-01-02 01:00"))), lake.gold)
    load_runs(spark, lake, RESPONSES)
    assert_loaded_once(spark, lake)
    mtimes_before = get_file_mtimes(lake.root)
    load_runs(spark, lake, RESPONSES)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_failure_between_gold_and_ledger_writes_preserves_counts(spark, lake):
    append_gold(gold(spark, merged(parse_utc("2024-01-02 01:00"))), lake.gold)
    with inject_failure(ledger, "_append", 1):
        load_runs(spark, lake, RESPONSES[:2])
    assert (
        ledger.read_ledger(spark, lake).isEmpty()
        and read_gold(spark, lake.gold).count() == 2
    )
    load_runs(spark, lake, RESPONSES)
    assert_loaded_once(spark, lake)
