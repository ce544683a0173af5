"""Tests for Gold merges, upserts and repairs, including recovery from interrupted runs."""

import shutil
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.readings import (
    find_new_readings,
    parse_timestamp,
    transform_to_silver,
)
from sensorlake.plans.gold import (
    backfill_gold,
    compact_gold,
    merge_gold,
    merge_gold_bucketed,
    repair_gold,
    silver_to_gold,
    upsert_gold,
)
from sensorlake.plans.lake import Lake, load, responses_to_gold
from sensorlake.sources import folders
from sensorlake.sources.gold import (
    append_gold,
    create_gold,
    read_gold,
    read_gold_days,
    read_gold_table,
    rewrite_gold,
)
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
    to_sorted_tuples,
)

TEXT = "2024-01-02T01:00:00Z"
TIME = parse_utc("2024-01-02 01:00")
RUN = parse_utc("2024-02-01")
LATER_RUN = parse_utc("2024-02-02")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "gold")


def merge(spark, path, *rows, run_ts=RUN, **options):
    merge_gold(transform_to_silver(bronze(spark, *rows)), path, run_ts, **options)


def values(spark, path):
    return to_sorted_tuples(read_gold(spark, path), "measurement_value", "last_updated")


def test_first_merge_creates_gold(spark, path):
    merge(spark, path, make_bronze_row(TEXT))
    assert to_sorted_tuples(read_gold(spark, path)) == [
        (1, 11, 10.0, TIME, None, None, TIME.date(), RUN)
    ]
    entries = {name.split("/")[0] for name in get_file_mtimes(path)}
    assert entries == {"ingest_date=2024-01-02", "_strays"}


def test_merge_is_noop_for_existing_keys(spark, path):
    append_gold(gold(spark, merged(TIME, ingest_date=date(1999, 1, 1))), path)
    mtimes_before = get_file_mtimes(path)
    correction = make_bronze_row(TEXT, 99.0)
    same_instant = make_bronze_row("2024-01-01T22:00:00-03:00")
    merge(
        spark,
        path,
        make_bronze_row(TEXT),
        correction,
        same_instant,
        make_bronze_row(TEXT, sensor_id=None),
    )
    merge(spark, path)
    assert get_file_mtimes(path) == mtimes_before


def test_merge_inserts_new_timestamps_and_stations_regardless_of_age(spark, path):
    merge(spark, path, make_bronze_row(TEXT))
    new_rows = make_bronze_row("2024-01-02T01:00:00.000001Z", 1.0), make_bronze_row(
        TEXT, 2.0, location_id=2
    )
    merge(spark, path, *new_rows, make_bronze_row("2022-11-28", 3.0), run_ts=LATER_RUN)
    assert values(spark, path) == [(n, LATER_RUN) for n in (1.0, 2.0, 3.0)] + [
        (10.0, RUN)
    ]


def test_merge_is_idempotent_across_many_noncontiguous_dates(spark, path):
    days = [date(2020, 1, 1) + timedelta(days=n * n) for n in range(40)]
    rows = [make_bronze_row(f"{day}T23:59:59.999999") for day in days]
    merge(spark, path, *rows)
    merge(spark, path, *rows)
    assert read_gold(spark, path).count() == 40


def test_merge_is_idempotent_for_boundary_dates(spark, path):
    timestamps = [
        "0001-01-03",
        "1582-10-10",
        "1969-12-31T23:59:59.5",
        "1970-01-01",
        "9999-12-31",
    ]
    merge(spark, path, *map(make_bronze_row, timestamps))
    merge(spark, path, *map(make_bronze_row, timestamps))
    assert read_gold(spark, path).count() == len(timestamps)


@pytest.mark.parametrize(
    "dedupe, kept", [(True, [10.0]), (False, [5.0, 10.0, "NaN", None])]
)
def test_merge_deduplicates_source_only_when_enabled(spark, path, dedupe, kept):
    rows = (
        make_bronze_row(TEXT, None),
        make_bronze_row(TEXT, NAN),
        make_bronze_row(TEXT),
        make_bronze_row(TEXT, 5.0, batch_id="b2"),
    )
    merge(spark, path, *rows, dedupe=dedupe)
    merge(spark, path, *rows, dedupe=dedupe)
    assert values(spark, path) == [(value, RUN) for value in kept]


def test_find_new_readings_treats_null_keys_as_unmatched(spark):
    source_df = parse_timestamp(
        bronze(
            spark,
            make_bronze_row(TEXT),
            make_bronze_row(TEXT, sensor_id=None),
            make_bronze_row("x"),
        )
    )
    target_df = gold(spark, merged(TIME), merged(TIME, sensor_id=None), merged(None))
    new_df = find_new_readings(source_df, target_df, "timestamp_casted")
    assert to_sorted_tuples(new_df, "sensor_id", "utc_timestamp") == [
        (11, "x"),
        (None, TEXT),
    ]


readings = st.builds(
    make_bronze_row,
    st.sampled_from([TEXT, "2024-01-02 01:00:00", "2024-01-03", "junk"]),
    st.sampled_from([1.0, 2.0, NAN, None]),
    sensor_id=st.integers(1, 4),
    batch_id=st.sampled_from(["b1", "b2", "b3"]),
)


@given(st.lists(readings, min_size=10))
def test_incremental_merge_matches_full_merge(spark, tmp_path_factory, rows):
    incremental_path, full_path = (
        str(tmp_path_factory.mktemp("gold")) for _ in range(2)
    )
    merge(spark, incremental_path, *(row for row in rows if row["batch_id"] == "b1"))
    merge(spark, incremental_path, *rows)
    merge(spark, full_path, *reversed(rows))
    assert to_sorted_tuples(read_gold(spark, incremental_path)) == to_sorted_tuples(
        read_gold(spark, full_path)
    )
    keys = to_sorted_tuples(read_gold(spark, full_path), *schemas.READING_KEY)
    assert len(keys) == len(set(keys))


def test_backfill_loads_latest_readings_within_lookback_window(spark, path):
    timestamps = [
        "2024-01-29T23:59:59.999999",
        "2024-01-30",
        "2024-01-31",
        "2025-01-01",
    ]
    rows = [(1, 11, {"utc": ts, "local": "x"}, 1.0, None) for ts in timestamps]
    rows += [(2, *row[1:]) for row in rows[:2]]
    source_df = create_df(spark, schemas.SOURCE_READINGS, rows)
    backfill_gold(source_df, path, RUN, days=2, cap=2)
    gold_rows = to_sorted_tuples(read_gold(spark, path), "location_id", "utc_timestamp")
    assert gold_rows == [
        (1, parse_utc(timestamps[2])),
        (1, parse_utc(timestamps[3])),
        (2, parse_utc(timestamps[1])),
    ]
    mtimes_before = get_file_mtimes(path)
    backfill_gold(source_df, path, RUN, days=2, cap=2)
    assert get_file_mtimes(path) == mtimes_before


def test_upsert_updates_values_and_rewrites_only_affected_partitions(spark, path):
    other_day = parse_utc("2024-01-09")
    existing_rows = (
        merged(TIME, 1.0, ingest_date=None, latitude=5.0),
        merged(TIME, 2.0),
        merged(other_day),
    )
    append_gold(gold(spark, *existing_rows), path)
    unaffected_mtimes = get_file_mtimes(f"{path}/ingest_date=2024-01-09")
    source_df = transform_to_silver(
        bronze(
            spark, make_bronze_row(TEXT, 0.5), make_bronze_row(TEXT, 2.0, batch_id="b2")
        )
    )
    upsert_gold(source_df, path, RUN)
    columns = "measurement_value", "latitude", "ingest_date", "last_updated"
    assert to_sorted_tuples(read_gold(spark, path), *columns) == [
        (2.0, 5.0, None, RUN),
        (2.0, None, TIME.date(), TIME),
        (10.0, None, other_day.date(), other_day),
    ]
    assert get_file_mtimes(f"{path}/ingest_date=2024-01-09") == unaffected_mtimes

    mtimes_before = get_file_mtimes(path)
    upsert_gold(source_df, path, LATER_RUN)
    assert get_file_mtimes(path) == mtimes_before


CORRUPT_GOLD_ROWS = [
    merged(TIME, 1.0, ingest_date=date(2024, 1, 1)),
    merged(TIME, 0.0, last_updated=RUN),
    merged(RUN, 2.0),
    merged(None, 3.0),
]
EXPECTED_REPAIRED_ROWS = [(1.0, TIME.date()), (2.0, RUN.date())]


def test_repair_quarantines_null_keys_and_is_idempotent(spark, path, tmp_path):
    append_gold(gold(spark, *CORRUPT_GOLD_ROWS), path)
    for _ in range(2):
        repair_gold(spark, path, str(tmp_path / "quarantine"))
        assert (
            to_sorted_tuples(read_gold(spark, path), "measurement_value", "ingest_date")
            == EXPECTED_REPAIRED_ROWS
        )
    assert to_sorted_tuples(
        read_gold(spark, str(tmp_path / "quarantine")), "measurement_value"
    ) == [(3.0,)]


@pytest.mark.parametrize("moves_before_stop", [0, 1, 4, 8])
def test_repair_interrupted_during_swap_recovers_without_data_loss(
    spark, path, tmp_path, monkeypatch, moves_before_stop
):
    append_gold(gold(spark, *CORRUPT_GOLD_ROWS), path)
    original_move = folders.move
    move_counter = count()

    def move_or_fail(*args):
        if next(move_counter) == moves_before_stop:
            raise InterruptedError
        original_move(*args)

    monkeypatch.setattr(folders, "move", move_or_fail)
    with pytest.raises(InterruptedError):
        repair_gold(spark, path, str(tmp_path / "quarantine"))
    with pytest.raises(RuntimeError, match="unfinished"):
        read_gold(spark, path)
    create_gold(spark, path)
    assert (
        to_sorted_tuples(read_gold(spark, path), "measurement_value", "ingest_date")
        == EXPECTED_REPAIRED_ROWS
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(spark, path):
    compact_gold(spark, path)
    append_gold(gold(spark, merged(TIME), merged(None), merged(RUN)), path)
    append_gold(gold(spark, merged(TIME), merged(None)), path)
    rows_before = to_sorted_tuples(read_gold(spark, path))
    unfragmented_mtimes = get_file_mtimes(f"{path}/ingest_date=2024-02-01")
    compact_gold(spark, path)
    assert to_sorted_tuples(read_gold(spark, path)) == rows_before
    assert len(read_gold(spark, path).inputFiles()) == 3
    assert get_file_mtimes(f"{path}/ingest_date=2024-02-01") == unfragmented_mtimes

    mtimes_before = get_file_mtimes(path)
    compact_gold(spark, path)
    assert get_file_mtimes(path) == mtimes_before


def test_merge_task_failure_leaves_gold_unchanged(spark, path):
    merge(spark, path, make_bronze_row(TEXT))
    source_df = transform_to_silver(
        bronze(spark, make_bronze_row("2024-01-05"), make_bronze_row("2024-01-06", 7.0))
    )
    failing_expr = F.when(
        F.col("measurement_value") == 7, F.raise_error("lost")
    ).otherwise(1.0)
    with pytest.raises(Exception, match="lost"):
        merge_gold(source_df.withColumn("latitude", failing_expr), path, LATER_RUN)
    assert values(spark, path) == [(10.0, RUN)]


def test_files_staged_by_killed_merge_are_never_committed(spark, path, tmp_path):
    merge(spark, str(tmp_path / "killed"), make_bronze_row(TEXT))
    shutil.copytree(
        tmp_path / "killed", Path(path, "_temporary", "0", "task_202401_0001_m_000000")
    )
    merge(spark, path, make_bronze_row(TEXT))
    assert values(spark, path) == [(10.0, RUN)]


def test_rerun_completes_partial_load(spark, tmp_path):
    lake = Lake(str(tmp_path))
    rows = [make_bronze_row(f"2024-01-0{day}", float(day)) for day in (1, 2, 3)]
    load(bronze(spark, rows[0]), lake, RUN)
    merge(spark, lake.gold, rows[1], run_ts=LATER_RUN)
    load(bronze(spark, *rows), lake, LATER_RUN)
    assert values(spark, lake.gold) == [(1.0, RUN), (2.0, LATER_RUN), (3.0, LATER_RUN)]


def test_pipeline_is_idempotent_and_skips_writes_without_valid_input(spark, tmp_path):
    lake = Lake(str(tmp_path))
    responses = [
        (1, RUN, 1, 500, make_response_body(make_item(value=1))),
        (2, RUN, 1, 200, make_response_body(make_item(), make_item())),
    ]
    responses_to_gold(create_df(spark, schemas.RESPONSES, responses[:1]), lake, RUN)
    assert list(tmp_path.iterdir()) == []

    responses_to_gold(create_df(spark, schemas.RESPONSES, responses), lake, RUN)
    mtimes_before = get_file_mtimes(lake.gold)
    responses_to_gold(create_df(spark, schemas.RESPONSES, responses), lake, LATER_RUN)
    assert get_file_mtimes(lake.gold) == mtimes_before
    assert values(spark, lake.gold) == [(12.5, RUN)]


def test_merge_scans_only_partitions_containing_source_dates(spark, path):
    history = [merged(TIME + timedelta(days=n)) for n in range(5)]
    append_gold(
        gold(spark, *history, merged(TIME, sensor_id=12, ingest_date=date(2019, 1, 1))),
        path,
    )
    merge_gold(transform_to_silver(bronze(spark, make_bronze_row(TEXT))), path, RUN)
    append_gold(
        gold(spark, merged(TIME, sensor_id=13, ingest_date=date(2030, 1, 1))), path
    )
    scanned_files = read_gold_days(
        spark, path, {(TIME.date() - date(1970, 1, 1)).days}
    ).inputFiles()
    assert {Path(file).parent.name[-10:] for file in scanned_files} == {
        "2019-01-01",
        "2024-01-02",
        "2030-01-01",
    }
    merge_gold(
        transform_to_silver(
            bronze(
                spark, *(make_bronze_row(TEXT, sensor_id=n) for n in (11, 12, 13, 14))
            )
        ),
        path,
        RUN,
    )
    assert to_sorted_tuples(
        read_gold(spark, path).filter(F.col("last_updated") == RUN), "sensor_id"
    ) == [(14,)]


def test_restarted_repair_quarantines_each_row_once(spark, path, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    null_key_row = merged(TIME, sensor_id=None)
    append_gold(gold(spark, merged(TIME), null_key_row, null_key_row), path)
    append_gold(gold(spark, null_key_row), quarantine_path)
    repair_gold(spark, path, quarantine_path)
    assert read_gold(spark, quarantine_path).count() == 2


def test_merge_matches_externally_written_rows_in_wrong_partition(spark, path):
    merge(spark, path, make_bronze_row("2024-01-01"), make_bronze_row("2024-01-09"))
    create_gold(spark, path, "edited_gold")
    gold(
        spark, merged(TIME, 1.0, ingest_date=date(2024, 1, 1))
    ).createOrReplaceTempView("edit")
    spark.sql("INSERT INTO edited_gold BY NAME SELECT * FROM edit")
    merge(spark, path, make_bronze_row(TEXT))
    assert values(spark, path) == [(1.0, TIME), (10.0, RUN), (10.0, RUN)]


@pytest.mark.parametrize(
    "index", [None, '{"ingest_date=2024-01-01": {"fi'], ids=["no index", "cut off"]
)
def test_merge_builds_index_for_externally_written_gold(spark, path, index):
    rows = (
        merged(TIME, ingest_date=date(2024, 1, 1)),
        merged(RUN),
        merged(TIME, sensor_id=12, ingest_date=None),
    )
    gold(spark, *rows).write.partitionBy("ingest_date").parquet(path)
    if index:
        folders.write_text(spark, f"{path}/_strays/index.json", index)
    merge(spark, path, make_bronze_row(TEXT), make_bronze_row(TEXT, sensor_id=12))
    assert read_gold(spark, path).count() == 3
    assert (
        len(
            read_gold_days(
                spark, path, {(TIME.date() - date(1970, 1, 1)).days}
            ).inputFiles()
        )
        == 2
    )


def test_bucketed_keys_stay_in_sync_with_gold(spark, path):
    def merge_sensors(*sensor_ids: int) -> list[tuple]:
        merge_gold_bucketed(
            transform_to_silver(
                bronze(spark, *(make_bronze_row(TEXT, sensor_id=n) for n in sensor_ids))
            ),
            path,
            3,
            RUN,
        )
        return to_sorted_tuples(read_gold(spark, path), "sensor_id")

    assert merge_sensors(1, 2) == merge_sensors(2, 1) == [(1,), (2,)]
    mtimes_before = get_file_mtimes(path)
    merge_sensors(1)
    assert get_file_mtimes(path) == mtimes_before

    mispartitioned_df = gold(
        spark, merged(TIME, sensor_id=3, ingest_date=date(2020, 1, 1))
    )
    mispartitioned_df.write.mode("append").partitionBy("ingest_date").parquet(path)
    rewrite_gold(read_gold(spark, path).filter("sensor_id = 1"), path)
    assert merge_sensors(1, 2, 3, 4) == [(1,), (2,), (3,), (4,)]
