"""Queries that replay the input tables through the streaming jobs.

Each table is split into two micro-batches, and the job is stopped and resumed between them.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.queries.jobs import create_empty_lake, create_lake_with_gold
from sensorlake.session import with_small_file_listing, with_batch_tuning
from sensorlake.sources.archive import unpack_files
from sensorlake.sources.bronze import read_bronze
from sensorlake.sources.gold import read_gold, read_appended_rows
from sensorlake.sources.scratch import create_scratch_folder
from sensorlake.sources.silver import read_silver
from sensorlake.sources.tables import Tables
from sensorlake.streaming import dashboard, ingest, monitoring, transit
from sensorlake.streaming.replay import split_into_micro_batches, replay


def _split_gold_by_merge(tables: Tables) -> list[DataFrame]:
    return split_into_micro_batches(tables.gold, "last_updated")


def stream_responses_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the responses through validation and return the resulting Bronze rows."""
    landing_path = create_empty_lake(spark).landing
    checkpoint_dir = create_scratch_folder(spark, "stream")
    replay(
        lambda responses: ingest.responses_to_bronze(
            responses, landing_path, checkpoint_dir
        ),
        split_into_micro_batches(Tables(spark, tables_dir).responses, "run_ts"),
    )
    return read_bronze(spark, landing_path)


def stream_files_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archived landing files incrementally and return the resulting Silver rows."""
    lake = create_empty_lake(spark)
    checkpoint_dir = create_scratch_folder(spark, "stream")
    for files in split_into_micro_batches(
        Tables(spark, tables_dir).landing_files, "landed_at"
    ):
        unpack_files(files, lake.landing)
        with with_batch_tuning(spark), with_small_file_listing(spark):
            ingest.files_to_silver(
                spark, lake.landing, lake.silver, checkpoint_dir
            ).awaitTermination()
    return read_silver(spark, lake.silver)


def stream_bronze_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the Bronze batches into Gold in ingestion order and return the inserted rows."""
    tables = Tables(spark, tables_dir)
    gold_path = create_lake_with_gold(tables).gold
    checkpoint_dir = create_scratch_folder(spark, "stream")
    gold_before = read_gold(spark, gold_path)
    replay(
        lambda bronze: ingest.bronze_to_gold(bronze, gold_path, checkpoint_dir),
        split_into_micro_batches(tables.bronze, "batch_id"),
    )
    return read_appended_rows(gold_before, gold_path)


def stream_dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the Gold merges and return the final dashboard KPIs."""
    stream_dir = create_scratch_folder(spark, "stream")
    replay(
        lambda gold: dashboard.maintain_kpis(gold, stream_dir),
        _split_gold_by_merge(Tables(spark, tables_dir)),
    )
    return dashboard.read_kpis(spark, stream_dir)


def stream_latest_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the Bronze batches and return the latest reading per sensor."""
    stream_dir = create_scratch_folder(spark, "stream")
    replay(
        lambda bronze: dashboard.maintain_latest_readings(bronze, stream_dir),
        split_into_micro_batches(Tables(spark, tables_dir).bronze, "batch_id"),
    )
    return dashboard.read_latest_readings(spark, stream_dir)


def stream_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the Gold merges and return the final hourly aggregates."""
    tables = Tables(spark, tables_dir)
    stream_dir = create_scratch_folder(spark, "stream")
    replay(
        lambda gold: monitoring.maintain_hourly_means(gold, tables.sensors, stream_dir),
        _split_gold_by_merge(tables),
    )
    return monitoring.read_hourly_means(spark, stream_dir)


def stream_limit_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the Gold merges and return the final limit exceedance alerts."""
    tables = Tables(spark, tables_dir)
    stream_dir = create_scratch_folder(spark, "stream")
    replay(
        lambda gold: monitoring.maintain_limit_alerts(
            gold, tables.sensors, tables.pollutants, stream_dir
        ),
        _split_gold_by_merge(tables),
    )
    return monitoring.read_limit_alerts(spark, stream_dir)


def stream_station_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the Gold merges and return the final station sessions."""
    tables = Tables(spark, tables_dir)
    stream_dir = create_scratch_folder(spark, "stream")
    replay(
        lambda gold: monitoring.maintain_station_sessions(gold, stream_dir),
        _split_gold_by_merge(tables),
    )
    return monitoring.read_station_sessions(spark, stream_dir)


def stream_transit_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the transit counts and Gold merges and return boardings joined with PM2.5."""
    tables = Tables(spark, tables_dir)
    stream_dir = create_scratch_folder(spark, "stream")
    static_tables = tables.stops, tables.stations, tables.sensors
    replay(
        lambda counts, gold: transit.maintain_transit_join(
            counts, gold, *static_tables, stream_dir
        ),
        split_into_micro_batches(tables.counts, "reported_at"),
        _split_gold_by_merge(tables),
    )
    return transit.read_transit_join(spark, stream_dir)
