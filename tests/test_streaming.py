"""Tests for the streaming jobs with arbitrary micro-batch boundaries and replayed micro-batches."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.queries import jobs_sql, streams, streams_sql
from sensorlake.sources import folders
from sensorlake.sources.bronze import read_bronze, stream_bronze, write_bronze
from sensorlake.sources.gold import read_gold
from sensorlake.sources.silver import read_silver
from sensorlake.sources.tables import Tables
from sensorlake.streaming import dashboard, ingest, monitoring, transit
from sensorlake.streaming.replay import split_into_micro_batches, replay
from sensorlake.streaming.stores import DailySummaries, KeyedTable, IntervalTable
from tests.comparison import assert_matches_sql
from tests.rows import (
    parse_utc,
    bronze,
    get_file_mtimes,
    create_df,
    gold,
    make_bronze_row,
    merged,
    to_sorted_tuples,
)

NIGHT_START = parse_utc("2024-03-01 22:00")


def split_into_random_increments(rows, parts=2):
    """Split ``rows`` into micro-batches by row hash, ignoring event-time order."""
    batch_index = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
    return [rows.filter(batch_index == i) for i in range(parts)]


def run_with_last_increment_replayed(job, checkpoint_dir):
    """Wrap ``job`` to run once, then restart as if it had crashed before its last micro-batch commit."""

    def run(*inputs):
        job(*inputs).awaitTermination()
        last_commit = max(
            Path(checkpoint_dir, "commits").glob("[0-9]*"),
            key=lambda file: int(file.name),
        )
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        last_commit.unlink()
        return job(*inputs)

    return run


def test_responses_are_landed_exactly_once(spark, awkward, tmp_path):
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "checkpoint")
    job = run_with_last_increment_replayed(
        lambda responses_df: ingest.responses_to_bronze(
            responses_df, landing_dir, checkpoint_dir
        ),
        checkpoint_dir,
    )
    replay(job, split_into_random_increments(Tables(spark, awkward).responses))
    assert_matches_sql(
        read_bronze(spark, landing_dir), streams_sql.LANDED_ITEMS, awkward
    )
    assert not list(tmp_path.rglob("delivery=None*"))


def test_silver_stream_ingests_each_file_once_and_skips_malformed_files(
    spark, tmp_path
):
    landing_dir, silver_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "silver", "checkpoint")
    )
    job = run_with_last_increment_replayed(
        lambda: ingest.files_to_silver(spark, landing_dir, silver_dir, checkpoint_dir),
        checkpoint_dir,
    )
    for collector in ("one", "two"):
        Path(landing_dir, collector).mkdir(parents=True)
        Path(landing_dir, collector, "same.json").write_text(
            '[{"utc_timestamp": "2020-01-01"}]'
        )
        Path(landing_dir, collector, "cut_off.json").write_text(
            '[{"utc_timestamp": "2020-01-01"},'
        )
        job().awaitTermination()
    assert to_sorted_tuples(read_silver(spark, silver_dir), "batch_id") == [
        ("same",),
        ("same",),
    ]


def test_file_listing_ignores_data_locality_while_stream_runs(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.sources.ignoreDataLocality"
    observed_values = []
    create_df(
        spark, schemas.LANDING_FILES, [("one/a.json", NIGHT_START, "[]")]
    ).write.parquet(f"{tmp_path}/landing_files.parquet")
    stub_query = SimpleNamespace(
        awaitTermination=lambda: observed_values.append(spark.conf.get(conf_key, None))
    )
    monkeypatch.setattr(ingest, "files_to_silver", lambda *_: stub_query)
    streams.stream_files_to_silver(spark, str(tmp_path))
    assert (
        observed_values == ["true", "true"] and spark.conf.get(conf_key, None) is None
    )


def test_running_stream_picks_up_first_write_to_empty_landing_dir(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "live")
    query = dashboard.maintain_latest_readings(
        stream_bronze(spark, landing_dir), output_dir, every="100 milliseconds"
    )
    try:
        write_bronze(
            bronze(spark, make_bronze_row("2024-03-01", batch_id="007")), landing_dir
        )
        # Wait twice: the first call may return after a file listing that started before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        dashboard.read_latest_readings(spark, output_dir), "sensor_id", "batch_id"
    ) == [(11, "007")]


def test_gold_stream_keeps_first_version_and_accepts_backfills_of_any_age(
    spark, tmp_path
):
    gold_dir = str(tmp_path / "gold")
    checkpoint_dir = str(tmp_path / "checkpoint")
    job = run_with_last_increment_replayed(
        lambda rows: ingest.bronze_to_gold(rows, gold_dir, checkpoint_dir),
        checkpoint_dir,
    )
    second_batch_df = bronze(
        spark,
        make_bronze_row("2024-03-01", 1.0, batch_id="b2"),
        make_bronze_row("2001-01-01", 2.0),
    )
    replay(job, [bronze(spark, make_bronze_row("2024-03-01", 9.0)), second_batch_df])
    assert to_sorted_tuples(read_gold(spark, gold_dir), "measurement_value") == [
        (2.0,),
        (9.0,),
    ]


@pytest.mark.parametrize("tables", ["exported", "awkward"])
def test_gold_stream_inserts_match_batch_merge(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    inserted_df = streams.stream_bronze_to_gold(spark, data_dir)
    assert inserted_df.filter("last_updated IS NULL").isEmpty()
    expected_sql = f"SELECT * EXCLUDE (last_updated) FROM ({jobs_sql.MERGE_INSERTS})"
    assert_matches_sql(inserted_df.drop("last_updated"), expected_sql, data_dir)


# Live table name -> (job, reader, reference SQL, streaming input tables, static input tables).
LIVE_TABLES = {
    "figures": (
        dashboard.maintain_kpis,
        dashboard.read_kpis,
        streams_sql.LIVE_KPIS,
        "gold",
        "",
    ),
    "latest": (
        dashboard.maintain_latest_readings,
        dashboard.read_latest_readings,
        streams_sql.LATEST_PER_SENSOR,
        "bronze",
        "",
    ),
    "hourly": (
        monitoring.maintain_hourly_means,
        monitoring.read_hourly_means,
        streams_sql.HOURLY_MEANS,
        "gold",
        "sensors",
    ),
    "alerts": (
        monitoring.maintain_limit_alerts,
        monitoring.read_limit_alerts,
        streams_sql.LIMIT_ALERTS,
        "gold",
        "sensors pollutants",
    ),
    "sessions": (
        monitoring.maintain_station_sessions,
        monitoring.read_station_sessions,
        streams_sql.STATION_SESSIONS,
        "gold",
        "",
    ),
    "transit": (
        transit.maintain_transit_join,
        transit.read_transit_join,
        streams_sql.TRANSIT_JOIN,
        "counts gold",
        "stops stations sensors",
    ),
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_tables_tolerate_out_of_order_data_and_replayed_batches(
    spark, awkward, tmp_path, name
):
    maintain_table, read_table, expected_sql, *input_groups = LIVE_TABLES[name]
    tables = Tables(spark, awkward)
    streamed_dfs, static_dfs = (
        [getattr(tables, table) for table in group.split()] for group in input_groups
    )
    job = run_with_last_increment_replayed(
        lambda *inputs: maintain_table(*inputs, *static_dfs, str(tmp_path)),
        tmp_path / "checkpoint",
    )
    replay(job, *map(split_into_random_increments, streamed_dfs))
    assert_matches_sql(read_table(spark, str(tmp_path)), expected_sql, awkward)


def test_alert_is_raised_across_midnight_and_retracted_by_later_reading(
    spark, tmp_path
):
    sensors_df = create_df(spark, schemas.SENSORS, [(11, 1, "pm25")])
    limits_df = create_df(spark, schemas.POLLUTANTS, [("pm25", "µg/m³", 20.0)])
    high_readings = [
        merged(NIGHT_START + timedelta(hours=n), 30.0 + n) for n in range(3)
    ]
    alert_snapshots = []

    def run_and_capture_alerts(readings_df):
        query = monitoring.maintain_limit_alerts(
            readings_df, sensors_df, limits_df, str(tmp_path)
        )
        query.awaitTermination()
        alert_snapshots.append(
            to_sorted_tuples(monitoring.read_limit_alerts(spark, str(tmp_path)))
        )
        return query

    low_reading = merged(NIGHT_START + timedelta(hours=2), 0.0)
    replay(
        run_and_capture_alerts,
        [
            gold(spark, *high_readings[:2]),
            gold(spark, high_readings[2]),
            gold(spark, low_reading),
        ],
    )
    assert alert_snapshots == [
        [],
        [(11, NIGHT_START, NIGHT_START + timedelta(hours=2), 3, 32.0)],
        [],
    ]


def make_readings_feeder(spark, tmp_path, job):
    """Return a function that runs ``job`` on new readings at given hour offsets from ``NIGHT_START``."""
    input_dir = str(tmp_path / "inbox")

    def feed_readings(*hour_offsets):
        rows = gold(
            spark,
            *(merged(NIGHT_START + timedelta(hours=offset)) for offset in hour_offsets),
        )
        rows.write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schemas.GOLD).parquet(input_dir)
        job(stream_df, str(tmp_path / "live")).awaitTermination()

    return feed_readings


def stop(*_):
    raise InterruptedError


def test_crash_during_publish_keeps_last_version_without_data_loss(
    spark, tmp_path, monkeypatch
):
    feed_readings = make_readings_feeder(spark, tmp_path, dashboard.maintain_kpis)
    output_dir = str(tmp_path / "live")
    feed_readings(0, 6)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(folders, "make_marker", stop)
        feed_readings(3)
    assert to_sorted_tuples(
        dashboard.read_kpis(spark, output_dir), "total_measurements"
    ) == [(2,)]
    feed_readings(9)
    assert to_sorted_tuples(
        dashboard.read_kpis(spark, output_dir), "total_measurements"
    ) == [(4,)]


def test_crash_between_log_and_session_writes_keeps_last_version_without_data_loss(
    spark, tmp_path, monkeypatch
):
    feed_readings = make_readings_feeder(
        spark, tmp_path, monitoring.maintain_station_sessions
    )
    output_dir = str(tmp_path / "live")
    feed_readings(0, 6)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(IntervalTable, "update", stop)
        feed_readings(3)
    assert to_sorted_tuples(
        monitoring.read_station_sessions(spark, output_dir), "readings"
    ) == [(1,), (1,)]
    feed_readings(9)
    sessions = to_sorted_tuples(monitoring.read_station_sessions(spark, output_dir))
    assert sessions == [(1, NIGHT_START, NIGHT_START + timedelta(hours=9), 4)]


def test_extending_long_session_does_not_rewrite_earlier_partitions(spark, tmp_path):
    feed_readings = make_readings_feeder(
        spark, tmp_path, monitoring.maintain_station_sessions
    )
    table_dir = tmp_path / "live" / "table"
    feed_readings(*range(0, 145, 3))
    mtimes_before = get_file_mtimes(table_dir)
    feed_readings(147)
    sessions = to_sorted_tuples(
        monitoring.read_station_sessions(spark, str(table_dir.parent))
    )
    assert sessions == [(1, NIGHT_START, NIGHT_START + timedelta(hours=147), 50)]
    changed_partitions = {
        name.split("/")[0]
        for name, _ in mtimes_before.items() ^ get_file_mtimes(table_dir).items()
    }
    assert len(changed_partitions) == 2


def test_small_upsert_to_keyed_table_writes_few_rows(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "key bigint, value bigint", ("key",))
    expected = {}
    rows_written = []
    for batch_id in range(7):
        updates = dict.fromkeys(
            range(100) if batch_id == 3 else (7, 10 + batch_id), batch_id
        )
        mtimes_before = get_file_mtimes(tmp_path / "layers")
        # Apply each micro-batch twice to check idempotency.
        for _ in range(2):
            table.upsert(create_df(spark, table.ddl, list(updates.items())), batch_id)
        new_files = [
            name
            for name in get_file_mtimes(tmp_path / "layers").keys() - mtimes_before
            if name.endswith(".parquet")
        ]
        rows_written.append(
            sum(
                pq.read_metadata(tmp_path / "layers" / name).num_rows
                for name in new_files
            )
        )
        expected |= updates
        assert to_sorted_tuples(table.read(spark)) == sorted(expected.items())
    assert rows_written == [2, 3, 2, 100, 2, 3, 2]


def create_daily_sum_summaries(output_dir) -> DailySummaries:
    return DailySummaries(
        str(output_dir), ("key",), lambda: [F.sum("amount").alias("amount")]
    )


def create_amounts_df(spark, *rows):
    return create_df(spark, "key bigint, day int, amount bigint", list(rows))


def test_daily_partition_grows_with_key_count_not_batch_count(spark, tmp_path):
    summaries = create_daily_sum_summaries(tmp_path)
    summaries.add(create_amounts_df(spark, (1, -3, 5), (1, 9, 1), (1, 12, 4)), 0)
    mtimes_before = get_file_mtimes(tmp_path / "day=-3")
    for batch_id in range(1, 6):
        # Apply each micro-batch twice to check idempotency.
        for _ in range(2):
            days, rows = summaries.add(
                create_amounts_df(spark, (1, 9, 1), (2, 9, 10)), batch_id
            )
        assert (days, to_sorted_tuples(rows)) == (
            [9],
            [(1, 9, 1 + batch_id), (2, 9, 10 * batch_id)],
        )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "day=9").rglob("*.parquet")
        )
        == 4
    )
    assert get_file_mtimes(tmp_path / "day=-3") == mtimes_before
    assert summaries.add(create_amounts_df(spark), 6, onwards=True)[0] == []
    days, rows = summaries.add(create_amounts_df(spark, (1, 10, 7)), 7, onwards=True)
    assert (days, to_sorted_tuples(rows)) == (
        [9, 10, 12],
        [(1, 9, 6), (1, 10, 7), (1, 12, 4), (2, 9, 50)],
    )


def test_retry_after_partial_commit_does_not_double_count(spark, tmp_path, monkeypatch):
    summaries = create_daily_sum_summaries(tmp_path)
    two_days_df = create_amounts_df(spark, (1, 1, 1), (1, 2, 1))
    make_marker = folders.make_marker
    summaries.add(two_days_df, 0)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            folders,
            "make_marker",
            lambda _, path: make_marker(spark, path) if "/day=1/" in path else stop(),
        )
        summaries.add(two_days_df, 1)
    assert to_sorted_tuples(summaries.add(two_days_df, 1)[1]) == [(1, 1, 2), (1, 2, 2)]


def test_rejects_summaries_partitioned_by_increment(spark, tmp_path):
    (tmp_path / "day=1" / "increment=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="new folder"):
        create_daily_sum_summaries(tmp_path).add(create_amounts_df(spark, (1, 1, 1)), 1)


def test_kpis_before_first_batch_match_empty_table(spark, tmp_path):
    assert to_sorted_tuples(dashboard.read_kpis(spark, str(tmp_path))) == [
        (0, 0, None, None)
    ]


def test_micro_batches_are_ordered_and_keep_equal_keys_together(spark):
    rows = bronze(
        spark, *(make_bronze_row("x", batch_id=f"b{n % 5}") for n in range(20))
    )
    parts = [
        to_sorted_tuples(batch_df, "batch_id")
        for batch_df in split_into_micro_batches(rows, "batch_id", 3)
    ]
    assert sum(parts, []) == to_sorted_tuples(rows, "batch_id")
    assert all(part and len(part) % 4 == 0 for part in parts)
