"""Tests for the files published to the dashboard and other downstream consumers."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sensorlake.plans import publish
from sensorlake.queries import dashboard
from sensorlake.sources.tables import Tables
from tests.rows import gold, to_sorted_tuples


def read_in_file_order(directory: Path) -> pa.Table:
    files = sorted(directory.glob("part-*"))
    assert len(files) > 1
    return pa.concat_tables(map(pq.read_table, files))


def test_export_is_sorted_newest_first_across_files(
    spark, awkward, many_tasks, tmp_path
):
    gold_df = Tables(spark, awkward).gold
    publish.export_newest_first(gold_df.repartition(5), str(tmp_path / "export"))
    export = read_in_file_order(tmp_path / "export")
    assert export["seq_no"].to_pylist() == list(range(1, gold_df.count() + 1))
    timestamps = export["utc_timestamp"]
    assert timestamps.equals(timestamps.sort("descending"))


def test_refresh_dashboard_writes_tables_matching_queries(
    spark, awkward, many_tasks, tmp_path
):
    publish.refresh_dashboard(Tables(spark, awkward).gold, str(tmp_path))
    for name in ("map_points", "recent_readings"):
        published_df = spark.read.parquet(str(tmp_path / name))
        assert to_sorted_tuples(published_df) == to_sorted_tuples(
            getattr(dashboard, name)(spark, awkward)
        )

    series = read_in_file_order(tmp_path / "sensor_series").select(
        ["sensor_id", "utc_timestamp"]
    )
    assert series.num_rows == dashboard.sensor_series(spark, awkward).count()
    assert series == series.sort_by(
        [("sensor_id", "ascending"), ("utc_timestamp", "descending")]
    )


def test_empty_gold_produces_zero_counts_and_null_label(spark, tmp_path):
    publish.refresh_dashboard(gold(spark), str(tmp_path))
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "headline_figures"))) == [
        (0, 0, None, None)
    ]


def test_newest_first_is_sorted_when_collected(spark, awkward, many_tasks):
    timestamps = dashboard.newest_first(spark, awkward).toArrow()["utc_timestamp"]
    assert timestamps.equals(timestamps.sort("descending"))


def test_daily_summary_is_partitioned_by_date(spark, awkward, tmp_path):
    tables = Tables(spark, awkward)
    summary_df = publish.publish_daily_summary(
        tables.gold, tables.sensors, tables.pollutants, str(tmp_path)
    )
    expected_partitions = {
        f"reading_date={day}" for (day,) in to_sorted_tuples(summary_df, "reading_date")
    }
    assert {path.name for path in tmp_path.iterdir()} == expected_partitions
