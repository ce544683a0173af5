"""Tests for reinstating withdrawn batches and for streams running while the withdrawal list changes."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake import cli
from sensorlake.plans import recovery
from sensorlake.plans.lake import Lake, load, load_changes
from sensorlake.plans.recovery import reinstate_batches, withdraw_batches
from sensorlake.sources import folders
from sensorlake.sources.bronze import read_bronze, write_bronze
from sensorlake.sources.gold import append_gold, read_gold
from sensorlake.sources.silver import read_silver
from sensorlake.sources.withdrawals import (
    track_reinstatement,
    track_withdrawal,
    exclude_withdrawn,
)
from sensorlake.streaming.ingest import files_to_gold, files_to_silver
from tests.rows import (
    bronze,
    get_file_mtimes,
    gold,
    make_bronze_row,
    merged,
    inject_failure,
    to_sorted_tuples,
)
from tests.test_recovery import (
    BAD_BATCH_PATTERNS,
    LATER,
    LOAD,
    REPAIR,
    BRONZE_ROWS,
    TEXT,
    TIME,
    readings,
    read_silver_batch_ids,
    read_gold_rows,
)

# Sensor 2's replacement row equals the reinstated reading, and sensor 4's batch stays withdrawn.
EXPECTED_REINSTATED_ROWS = [
    (1, 9.0, LATER),
    (2, "NaN", REPAIR),
    (3, None, LOAD),
    (5, 10.0, LATER),
    (6, 10.0, LOAD),
]


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path))


@pytest.fixture
def withdrawn(spark, lake):
    load(bronze(spark, *BRONZE_ROWS), lake, LOAD)
    withdraw_batches(spark, lake, BAD_BATCH_PATTERNS, REPAIR)
    return lake


def test_reinstatement_restores_deleted_readings_and_overwrites_replacements(
    spark, withdrawn
):
    write_bronze(bronze(spark, *BRONZE_ROWS), withdrawn.landing)
    unaffected_mtimes = get_file_mtimes(f"{withdrawn.gold}/ingest_date=2024-01-09")
    command = f"reinstate --root {withdrawn.root} --batch bad* --run-time {LATER.isoformat()}".split()
    cli.main(command)
    assert read_gold_rows(spark, withdrawn) == EXPECTED_REINSTATED_ROWS
    assert (
        get_file_mtimes(f"{withdrawn.gold}/ingest_date=2024-01-09") == unaffected_mtimes
    )

    mtimes_before = get_file_mtimes(withdrawn.root)
    cli.main(command)
    assert get_file_mtimes(withdrawn.root) == mtimes_before
    load_changes(read_bronze(spark, withdrawn.landing), withdrawn)
    assert read_gold_rows(spark, withdrawn) == EXPECTED_REINSTATED_ROWS
    assert read_silver_batch_ids(spark, withdrawn) == {
        "a",
        "bad1",
        "bad2",
        "c",
        "d",
        "xy",
    }


@pytest.mark.parametrize(
    "module, step, calls",
    [(folders, "move", 2), (recovery, "merge_gold", 0)],
    ids=["within Gold", "before the merge"],
)
def test_interrupted_reinstatement_blocks_other_jobs_until_completed(
    spark, withdrawn, module, step, calls
):
    bronze_df = bronze(spark, *BRONZE_ROWS)
    with inject_failure(module, step, calls):
        reinstate_batches(bronze_df, withdrawn, ["bad*"], LATER)
    with pytest.raises(RuntimeError, match="reinstatement of bad"):
        load(bronze_df, withdrawn)
    with pytest.raises(RuntimeError, match="reinstatement of bad"), track_withdrawal(
        spark, withdrawn.landing, ["c"]
    ):
        pass
    reinstate_batches(bronze_df, withdrawn, [], LATER)
    assert (
        read_gold_rows(spark, withdrawn) == EXPECTED_REINSTATED_ROWS
        and read_silver(spark, withdrawn.silver).count() == len(BRONZE_ROWS) - 1
    )


def test_reinstatement_preserves_gold_rows_from_other_sources(spark, lake):
    append_gold(gold(spark, merged(TIME, 7.0)), lake.gold)
    bronze_df = bronze(
        spark,
        make_bronze_row(TEXT, 1.0, batch_id="a"),
        make_bronze_row(TEXT, 2.0, batch_id="b"),
    )
    withdraw_batches(spark, lake, ["a"])
    load(bronze_df, lake, LOAD)
    reinstate_batches(bronze_df, lake, ["a"], LATER)
    assert read_gold_rows(spark, lake) == [(11, 7.0, TIME)] and read_silver_batch_ids(
        spark, lake
    ) == {"a", "b"}


@settings(max_examples=2)
@given(st.lists(readings, min_size=40))
def test_reinstating_equals_never_withdrawing(spark, tmp_path_factory, rows):
    repaired_lake, expected_lake = (
        Lake(str(tmp_path_factory.mktemp("lake"))) for _ in range(2)
    )
    load(bronze(spark, *rows), repaired_lake, LOAD)
    withdraw_batches(spark, repaired_lake, ["a", "b", "c"], LOAD)
    reinstate_batches(bronze(spark, *rows), repaired_lake, ["a", "c"], LOAD)
    load(
        bronze(spark, *(row for row in rows if row["batch_id"] != "b")),
        expected_lake,
        LOAD,
    )
    assert to_sorted_tuples(read_gold(spark, repaired_lake.gold)) == to_sorted_tuples(
        read_gold(spark, expected_lake.gold)
    )
    assert to_sorted_tuples(
        read_silver(spark, repaired_lake.silver)
    ) == to_sorted_tuples(read_silver(spark, expected_lake.silver))


def test_prefix_reinstates_matching_entries_but_not_part_of_broader_pattern(
    spark, lake
):
    for _ in range(2):
        with track_withdrawal(spark, lake.landing, ["bad1", "bad2*", "x*"]):
            with pytest.raises(
                RuntimeError, match="withdrawal of bad1"
            ), track_reinstatement(spark, lake.landing, ["c"]):
                pass
        with pytest.raises(ValueError, match="as a whole"), track_reinstatement(
            spark, lake.landing, ["bad1", "xy"]
        ):
            pass
        with track_reinstatement(spark, lake.landing, ["bad*", "unknown"]):
            pass
    allowed_df = exclude_withdrawn(bronze(spark, *BRONZE_ROWS), lake.landing)
    assert {batch_id for (batch_id,) in to_sorted_tuples(allowed_df, "batch_id")} == {
        "a",
        "bad1",
        "bad2",
        "c",
        "d",
    }


def test_running_stream_uses_latest_withdrawal_list(spark, lake):
    def ingest_batches(**sensor_id_by_batch: int) -> None:
        rows = (
            make_bronze_row(TEXT, batch_id=batch_id, sensor_id=sensor_id)
            for batch_id, sensor_id in sensor_id_by_batch.items()
        )
        write_bronze(bronze(spark, *rows), lake.landing)
        stream.processAllAvailable()

    withdraw_batches(spark, lake, ["mistaken*"])
    stream = files_to_gold(
        spark, lake.landing, lake.gold, f"{lake.root}/progress", "1 second"
    )
    try:
        ingest_batches(bad1=1)
        withdraw_batches(spark, lake, ["bad*"])
        reinstate_batches(
            read_bronze(spark, lake.landing, with_withdrawn=True), lake, ["mistaken*"]
        )
        ingest_batches(bad2=2, mistaken1=3)
    finally:
        stream.stop()
    assert to_sorted_tuples(read_gold(spark, lake.gold), "sensor_id") == [(3,)]


def test_stream_loaded_gold_uses_replacement_rows_from_bronze(spark, lake):
    write_bronze(bronze(spark, *BRONZE_ROWS), lake.landing)
    files_to_gold(
        spark, lake.landing, lake.gold, f"{lake.root}/progress"
    ).awaitTermination()
    rows_before = [row[:2] for row in read_gold_rows(spark, lake)]
    withdraw_batches(spark, lake, BAD_BATCH_PATTERNS)
    assert [row[:2] for row in read_gold_rows(spark, lake)] == [
        (1, 2.0),
        (2, "NaN"),
        (3, None),
        (6, 10.0),
    ]
    reinstate_batches(
        read_bronze(spark, lake.landing, with_withdrawn=True), lake, BAD_BATCH_PATTERNS
    )
    assert [row[:2] for row in read_gold_rows(spark, lake)] == rows_before


def test_withdrawal_rejects_stream_written_silver_without_modifying_files(spark, lake):
    write_bronze(bronze(spark, *BRONZE_ROWS), lake.landing)
    files_to_silver(
        spark, lake.landing, lake.silver, f"{lake.root}/progress"
    ).awaitTermination()
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(ValueError, match="not a Silver folder for batch jobs"):
        withdraw_batches(spark, lake, BAD_BATCH_PATTERNS)
    assert get_file_mtimes(lake.root) == mtimes_before
