"""Tests for batch withdrawal and quarantine replay, with and without mid-run failures."""

import json
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake import schemas
from sensorlake.plans import recovery
from sensorlake.plans.extract import quarantine_rejected_items, read_rejected_items
from sensorlake.plans.lake import Lake, load, load_changes
from sensorlake.plans.recovery import (
    preview_withdrawal,
    replay_quarantine,
    suggest_renames,
    withdraw_batches,
)
from sensorlake.sources import folders
from sensorlake.sources.bronze import read_bronze, write_bronze
from sensorlake.sources.gold import append_gold, read_gold
from sensorlake.sources.silver import read_silver
from tests.rows import (
    NAN,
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

TEXT = "2024-01-02T01:00:00Z"
TIME = parse_utc("2024-01-02 01:00")
LOAD = parse_utc("2024-02-01")
REPAIR = parse_utc("2024-02-02")
LATER = parse_utc("2024-02-03")
RENAMES = {"sensorsId": ["sensorId", "sensorsid"]}

BRONZE_ROWS = [
    *(
        make_bronze_row(TEXT, value, sensor_id=1, batch_id=batch_id)
        for value, batch_id in [(9.0, "bad1"), (2.0, "c"), (1.0, "d")]
    ),
    *(
        make_bronze_row(TEXT, NAN, sensor_id=2, batch_id=batch_id)
        for batch_id in ("bad2", "c")
    ),
    *(
        make_bronze_row(TEXT, None, sensor_id=3, batch_id=batch_id)
        for batch_id in ("a", "bad1")
    ),
    make_bronze_row(TEXT, None, sensor_id=4, batch_id="x"),
    make_bronze_row("2024-01-05", sensor_id=5, batch_id="bad2"),
    make_bronze_row("2024-01-09", sensor_id=6, batch_id="xy"),
]
BAD_BATCH_PATTERNS = ["bad*", "x"]
EXPECTED_REMAINING_ROWS = [
    (1, 2.0, REPAIR),
    (2, "NaN", REPAIR),
    (3, None, LOAD),
    (6, 10.0, LOAD),
]


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path))


def read_gold_rows(spark, lake):
    return to_sorted_tuples(
        read_gold(spark, lake.gold), "sensor_id", "measurement_value", "last_updated"
    )


def read_silver_batch_ids(spark, lake):
    return {
        batch_id
        for (batch_id,) in to_sorted_tuples(read_silver(spark, lake.silver), "batch_id")
    }


def test_preview_withdrawal_lists_affected_rows_without_modifying_files(spark, lake):
    assert preview_withdrawal(spark, lake, BAD_BATCH_PATTERNS).isEmpty()
    load(bronze(spark, *BRONZE_ROWS), lake, LOAD)
    mtimes_before = get_file_mtimes(lake.root)
    preview = to_sorted_tuples(
        preview_withdrawal(spark, lake, BAD_BATCH_PATTERNS),
        "sensor_id",
        "batch_id",
        "action",
        "new_measurement_value",
    )
    assert preview == [
        (1, "bad1", "replace", 2.0),
        (2, "bad2", "replace", "NaN"),
        (4, "x", "delete", None),
        (5, "bad2", "delete", None),
    ]
    assert (
        preview_withdrawal(spark, lake, ["unknown"]).isEmpty()
        and get_file_mtimes(lake.root) == mtimes_before
    )
    with pytest.raises(ValueError, match="batch ids"):
        preview_withdrawal(spark, lake, "bad1")


@pytest.mark.parametrize(
    "module, step, calls",
    [
        (recovery, "rewrite_gold", 0),
        (folders, "move", 1),
        (recovery, "rewrite_silver", 0),
        (folders, "move", 8),
    ],
    ids=["before Gold", "within Gold", "before Silver", "within Silver"],
)
def test_interrupted_withdrawal_blocks_loads_until_completed(
    spark, lake, module, step, calls
):
    load(bronze(spark, *BRONZE_ROWS), lake, LOAD)
    with inject_failure(module, step, calls):
        withdraw_batches(spark, lake, BAD_BATCH_PATTERNS, REPAIR)
    with pytest.raises(RuntimeError, match="unfinished"):
        load(bronze(spark, *BRONZE_ROWS), lake, LATER)
    withdraw_batches(spark, lake, [], REPAIR)
    assert read_gold_rows(
        spark, lake
    ) == EXPECTED_REMAINING_ROWS and read_silver_batch_ids(spark, lake) == {
        "a",
        "c",
        "d",
        "xy",
    }


def test_withdrawal_deletes_only_withdrawn_batch_rows_in_any_partition(spark, lake):
    append_gold(
        gold(
            spark,
            merged(TIME, 7.0, sensor_id=1),
            merged(TIME, ingest_date=date(2020, 1, 1)),
        ),
        lake.gold,
    )
    load(
        bronze(spark, make_bronze_row(TEXT, sensor_id=1), make_bronze_row(TEXT)),
        lake,
        LOAD,
    )
    withdraw_batches(spark, lake, ["b1"], REPAIR)
    assert read_gold_rows(spark, lake) == [(1, 7.0, TIME)]


readings = st.builds(
    make_bronze_row,
    st.sampled_from([TEXT, "2024-01-02 01:00:00", "2024-01-03"]),
    st.sampled_from([1.0, 2.0, NAN, None]),
    sensor_id=st.integers(1, 6),
    latitude=st.sampled_from([None, 1.0]),
    batch_id=st.sampled_from("abcd"),
)


@settings(max_examples=3)
@given(st.lists(readings, min_size=25))
def test_withdrawing_batches_sequentially_equals_never_loading_them(
    spark, tmp_path_factory, rows
):
    repaired_lake, expected_lake = (
        Lake(str(tmp_path_factory.mktemp("lake"))) for _ in range(2)
    )
    load(bronze(spark, *rows), repaired_lake, LOAD)
    for batch_id in "ab":
        withdraw_batches(spark, repaired_lake, [batch_id], LOAD)
    load(
        bronze(spark, *(row for row in rows if row["batch_id"] > "b")),
        expected_lake,
        LOAD,
    )
    assert to_sorted_tuples(read_gold(spark, repaired_lake.gold)) == to_sorted_tuples(
        read_gold(spark, expected_lake.gold)
    )
    assert to_sorted_tuples(
        read_silver(spark, repaired_lake.silver)
    ) == to_sorted_tuples(read_silver(spark, expected_lake.silver))


@pytest.mark.parametrize("batches", ["b1", ["*"], [""]])
def test_withdrawal_rejects_malformed_or_match_all_patterns(spark, lake, batches):
    with pytest.raises(ValueError, match="list of batch ids"):
        withdraw_batches(spark, lake, batches)


def make_drifted_item(**overrides) -> dict:
    return make_item("sensorsId", **overrides)


UNRECOVERABLE_ITEMS = [
    make_item(sensorsId=None, sensorId=5),
    make_drifted_item(sensorId=None, sensorsid=6),
    make_drifted_item(SensorId=7),
    make_drifted_item(sensorId=8, value="4d"),
    make_drifted_item(sensorId=9.5),
    [make_drifted_item(sensorId=10)],
]
EXPECTED_RECOVERED_ROWS = [(1, 12.5, REPAIR), (3, "NaN", REPAIR), (11, 1.0, TIME)]


@pytest.fixture
def quarantined(spark, lake):
    recoverable_items = [
        make_drifted_item(sensorsid=2, sensorId=1),
        make_drifted_item(sensorsid="3", value=NAN),
        make_drifted_item(sensorId=11),
    ]
    invalid_timestamp_item = make_drifted_item(
        sensorId=4, datetime={"utc": "soon", "local": "x"}
    )
    responses = [
        (
            1,
            LOAD,
            1,
            200,
            make_response_body(
                *recoverable_items,
                invalid_timestamp_item,
                *UNRECOVERABLE_ITEMS,
                make_item(sensorsId=99)
            ),
        ),
        (
            2,
            LOAD + timedelta(microseconds=1),
            1,
            200,
            make_response_body(make_drifted_item(sensorId=1, value=0)),
        ),
        (
            3,
            LOAD + timedelta(hours=1),
            1,
            200,
            make_response_body(make_drifted_item(sensorId=1, value=0)),
        ),
    ]
    append_gold(gold(spark, merged(TIME, 1.0)), lake.gold)
    quarantine_rejected_items(
        create_df(spark, schemas.RESPONSES, responses), lake.quarantine
    )
    return lake


def read_quarantined_items(spark, lake):
    return [
        json.loads(item_json)
        for _, item_json in to_sorted_tuples(
            read_rejected_items(spark, lake.quarantine), "item_index", "item"
        )
    ]


def test_suggest_renames_counts_recoverable_items_per_rename(spark, quarantined):
    assert to_sorted_tuples(suggest_renames(spark, quarantined)) == [
        ("sensorsId", "SensorId", 1, LOAD, LOAD, 1),
        ("sensorsId", "sensorId", 5, LOAD, LOAD + timedelta(hours=1), 1),
        ("sensorsId", "sensorsid", 3, LOAD, LOAD, 0),
    ]


def test_suggest_renames_returns_only_unknown_keys_with_compatible_types(spark, lake):
    assert suggest_renames(spark, lake).isEmpty()
    items = [
        make_item("datetime", when=make_item()["datetime"], day={"utc": TEXT}),
        make_item("value", **{'a "b".c': NAN, "unit": "ppm", "flag": None}),
        make_item("value", "sensorsId", both=1),
    ]
    quarantine_rejected_items(
        create_df(
            spark, schemas.RESPONSES, [(1, LOAD, 1, 200, make_response_body(*items))]
        ),
        lake.quarantine,
    )
    suggestions = to_sorted_tuples(
        suggest_renames(spark, lake), "contract_key", "other_key"
    )
    assert suggestions == [("datetime", "when"), ("value", 'a "b".c')]


def test_replay_loads_recoverable_items_and_keeps_others_quarantined(
    spark, quarantined
):
    replay_quarantine(spark, quarantined, RENAMES, REPAIR)
    assert (
        read_gold_rows(spark, quarantined) == EXPECTED_RECOVERED_ROWS
        and read_quarantined_items(spark, quarantined) == UNRECOVERABLE_ITEMS
    )

    mtimes_before = get_file_mtimes(quarantined.root)
    replay_quarantine(spark, quarantined, RENAMES, LATER)
    assert get_file_mtimes(quarantined.root) == mtimes_before
    replay_quarantine(spark, quarantined, {"sensorsId": ["SensorId"]}, LATER)
    assert set(read_gold_rows(spark, quarantined)) == {
        *EXPECTED_RECOVERED_ROWS,
        (7, 12.5, LATER),
    }


@pytest.mark.parametrize(
    "module, step, calls", [(recovery, "insert_readings", 0), (folders, "move", 1)]
)
def test_interrupted_replay_resumes_without_data_loss_or_duplicates(
    spark, quarantined, module, step, calls
):
    with inject_failure(module, step, calls):
        replay_quarantine(spark, quarantined, RENAMES, REPAIR)
    replay_quarantine(spark, quarantined, RENAMES, REPAIR)
    assert (
        read_gold_rows(spark, quarantined) == EXPECTED_RECOVERED_ROWS
        and read_quarantined_items(spark, quarantined) == UNRECOVERABLE_ITEMS
    )
    assert (
        read_bronze(spark, quarantined.landing).count(),
        read_silver(spark, quarantined.silver).count(),
    ) == (6, 5)


def test_replay_of_requarantined_run_loads_only_new_items(spark, lake):
    responses = [
        (
            sensor_id,
            LOAD,
            sensor_id,
            200,
            make_response_body(make_drifted_item(sensorId=sensor_id, value=NAN)),
        )
        for sensor_id in (1, 2)
    ]
    for received_responses in (responses[:1], responses):
        quarantine_rejected_items(
            create_df(spark, schemas.RESPONSES, received_responses), lake.quarantine
        )
        replay_quarantine(spark, lake, RENAMES)
    for layer_df in (
        read_bronze(spark, lake.landing),
        read_silver(spark, lake.silver),
        read_gold(spark, lake.gold),
    ):
        assert to_sorted_tuples(layer_df, "sensor_id") == [(1,), (2,)]


def test_replay_rejects_rename_for_unknown_contract_key(spark, lake):
    with pytest.raises(ValueError, match="sensorId"):
        replay_quarantine(spark, lake, {"sensorId": ["sensorsId"]})
