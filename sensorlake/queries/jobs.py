"""Queries that run the batch jobs on a scratch lake seeded from the exported tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.readings import (
    BATCH_PREFIX,
    LOOKBACK_DAYS,
    union_batches,
    transform_to_silver,
)
from sensorlake.plans import extract, gold, lake, ledger, publish, recovery, silver
from sensorlake.plans.lake import Lake
from sensorlake.queries import EXPORTED_AT
from sensorlake.reports import layers
from sensorlake.sources.archive import unpack_files
from sensorlake.sources.bronze import read_bronze
from sensorlake.sources.gold import append_gold, read_gold, read_appended_rows
from sensorlake.sources.scratch import create_scratch_folder
from sensorlake.sources.silver import read_silver, read_staging
from sensorlake.sources.tables import Tables

# Schema drift: since 5 March, some stations send the sensor ID under one of these keys.
_DRIFTED_KEYS = {"sensorsId": ("sensorId", "sensorsid")}
_BAD_BATCHES = ("measurements_20240304*",)


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty scratch lake."""
    return Lake(create_scratch_folder(spark, "lake"))


def create_lake_with_gold(tables: Tables) -> Lake:
    """Create a scratch lake seeded with a copy of the exported Gold table."""
    scratch_lake = create_empty_lake(tables.spark)
    append_gold(tables.gold, scratch_lake.gold)
    return scratch_lake


def extract_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the extract job over all recorded runs and return Bronze."""
    tables = Tables(spark, tables_dir)
    landing_path = create_empty_lake(spark).landing
    extract.extract_recorded(tables.stations, tables.responses, landing_path)
    return read_bronze(spark, landing_path)


def extract_feed_to_bronze(
    spark: SparkSession, tables_dir: str, run_ts: datetime = EXPORTED_AT
) -> DataFrame:
    """Bronze after landing the latest reading of every sensor in a search area."""
    tables = Tables(spark, tables_dir)
    landing_path = create_empty_lake(spark).landing
    extract.extract_feed(
        tables.areas, tables.stations, tables.feed, landing_path, run_ts
    )
    return read_bronze(spark, landing_path)


def quarantine_rejected_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the items that fail contract validation and return the stored items."""
    quarantine_path = create_empty_lake(spark).quarantine
    extract.quarantine_rejected_items(
        Tables(spark, tables_dir).responses, quarantine_path
    )
    return extract.read_rejected_items(spark, quarantine_path)


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild Silver from the archived landing files and return it."""
    scratch_lake = create_empty_lake(spark)
    unpack_files(Tables(spark, tables_dir).landing_files, scratch_lake.landing)
    silver.bronze_to_silver(spark, scratch_lake.landing, scratch_lake.silver)
    return read_silver(spark, scratch_lake.silver)


def staging_daily_counts(
    spark: SparkSession, tables_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Return daily counts for the last week, querying Silver through the staging view."""
    silver_path = create_empty_lake(spark).silver
    silver.rebuild_silver(Tables(spark, tables_dir).bronze, silver_path)
    start_date = (as_of - timedelta(days=LOOKBACK_DAYS)).date()
    return layers.daily_counts(read_staging(spark, silver_path), start_date)


def silver_incremental_refresh(
    spark: SparkSession, tables_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Refresh Silver with the last day's batches and report the growth of each date partition."""
    bronze_df = Tables(spark, tables_dir).bronze
    silver_path = create_empty_lake(spark).silver
    last_day_prefix = f"{BATCH_PREFIX}{as_of - timedelta(days=1):%Y%m%d}"
    silver.rebuild_silver(
        bronze_df.filter(bronze_df.batch_id < last_day_prefix), silver_path
    )
    before_df = read_silver(spark, silver_path)
    silver.refresh_silver(
        bronze_df.filter(bronze_df.batch_id >= last_day_prefix), silver_path
    )
    return layers.silver_growth(before_df, read_silver(spark, silver_path))


def lasting_staging_table(
    spark: SparkSession, tables_dir: str, split: str = "measurements_20240304"
) -> DataFrame:
    """Summarise the persistent staging table from a new session after each of three Silver jobs.

    Silver is built from the batches before ``split``, refreshed with the rest, then rebuilt from only the latter.
    """
    bronze_df = Tables(spark, tables_dir).bronze
    scratch_lake = create_empty_lake(spark)
    table = f"`{spark.catalog.currentDatabase()}`.staging_{uuid4().hex}"
    is_before_split = bronze_df.batch_id < split
    stages = {
        "build": (silver.rebuild_silver, is_before_split),
        "refresh": (silver.refresh_silver, ~is_before_split),
        "rebuild": (silver.rebuild_silver, ~is_before_split),
    }
    for stage, (job, batch_filter) in stages.items():
        job(bronze_df.filter(batch_filter), scratch_lake.silver, table=table)
        summary_df = (
            spark.newSession()
            .table(table)
            .groupBy(F.lit(stage).alias("stage"), "ingest_date")
            .agg(
                F.count("*").alias("readings"),
                F.count_distinct("batch_id").alias("batch_count"),
                F.max("timestamp_casted").alias("last_reading"),
            )
        )
        summary_df.write.mode("append").parquet(f"{scratch_lake.root}/seen")
    return spark.read.parquet(f"{scratch_lake.root}/seen")


def silver_to_gold(
    spark: SparkSession, tables_dir: str, run_ts: datetime = EXPORTED_AT
) -> DataFrame:
    """Merge Silver into Gold and return the full Gold table."""
    tables = Tables(spark, tables_dir)
    scratch_lake = create_lake_with_gold(tables)
    silver.rebuild_silver(tables.bronze, scratch_lake.silver)
    gold.silver_to_gold(spark, scratch_lake.silver, scratch_lake.gold, run_ts)
    return read_gold(spark, scratch_lake.gold)


def gold_merge_keep_repeats(
    spark: SparkSession, tables_dir: str, run_ts: datetime = EXPORTED_AT
) -> DataFrame:
    """Merge new readings without deduplicating them and return the full Gold table."""
    tables = Tables(spark, tables_dir)
    gold_path = create_lake_with_gold(tables).gold
    gold.merge_gold(transform_to_silver(tables.bronze), gold_path, run_ts, dedupe=False)
    return read_gold(spark, gold_path)


def gold_merge_bucketed(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime = EXPORTED_AT,
    buckets: int = 8,
) -> DataFrame:
    """Merge the earlier batches, then the last day's, against Gold's bucketed keys and return the full table."""
    tables = Tables(spark, tables_dir)
    gold_path = create_lake_with_gold(tables).gold
    is_before_last_day = (
        F.col("batch_id") < f"{BATCH_PREFIX}{run_ts - timedelta(days=1):%Y%m%d}"
    )
    for batch_filter in (is_before_last_day, ~is_before_last_day):
        gold.merge_gold_bucketed(
            transform_to_silver(tables.bronze.filter(batch_filter)),
            gold_path,
            buckets,
            run_ts,
        )
    return read_gold(spark, gold_path)


def gold_upsert_corrections(
    spark: SparkSession, tables_dir: str, run_ts: datetime = EXPORTED_AT
) -> DataFrame:
    """Upsert new and corrected readings and return the full Gold table."""
    tables = Tables(spark, tables_dir)
    gold_path = create_lake_with_gold(tables).gold
    gold.upsert_gold(transform_to_silver(tables.bronze), gold_path, run_ts)
    return read_gold(spark, gold_path)


def history_backfill_to_gold(
    spark: SparkSession, tables_dir: str, run_ts: datetime = EXPORTED_AT
) -> DataFrame:
    """Backfill Gold from the source's history and return the inserted rows."""
    tables = Tables(spark, tables_dir)
    gold_path = create_lake_with_gold(tables).gold
    before_df = read_gold(spark, gold_path)
    gold.backfill_gold(tables.feed, gold_path, run_ts)
    return read_appended_rows(before_df, gold_path)


def gold_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair Gold and return it, with one row per reading in the correct date partition."""
    scratch_lake = create_lake_with_gold(Tables(spark, tables_dir))
    gold.repair_gold(spark, scratch_lake.gold, scratch_lake.quarantine)
    return read_gold(spark, scratch_lake.gold)


def responses_to_gold(
    spark: SparkSession, tables_dir: str, run_ts: datetime = EXPORTED_AT
) -> DataFrame:
    """Run the full pipeline on all station responses in an empty lake and return Gold."""
    scratch_lake = create_empty_lake(spark)
    lake.responses_to_gold(Tables(spark, tables_dir).responses, scratch_lake, run_ts)
    return read_gold(spark, scratch_lake.gold)


def change_set_load(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime = EXPORTED_AT,
    loads_before: Sequence[str] = ("measurements_20240306", "measurements_20240306_23"),
) -> DataFrame:
    """Report the rows that each incremental load adds per date.

    One load runs before each batch in ``loads_before`` arrives, and a final load covers all batches.
    """
    tables = Tables(spark, tables_dir)
    scratch_lake = create_lake_with_gold(tables)
    reports = []
    for load_no, batch_filter in enumerate(
        [*(F.col("batch_id") < batch for batch in loads_before), F.lit(True)], 1
    ):
        before_df = read_gold(spark, scratch_lake.gold)
        changes_df = lake.load_changes(
            tables.bronze.filter(batch_filter), scratch_lake, run_ts
        )
        report_df = layers.load_report(
            changes_df,
            read_appended_rows(before_df, scratch_lake.gold),
            read_gold(spark, scratch_lake.gold),
        )
        reports.append(report_df.select(F.lit(load_no).alias("load_no"), "*"))
    return union_batches(*reports)


def run_ledger(
    spark: SparkSession, tables_dir: str, run_ts: datetime = EXPORTED_AT
) -> DataFrame:
    """Load all recorded runs through to Gold and return the run ledger."""
    tables = Tables(spark, tables_dir)
    scratch_lake = create_lake_with_gold(tables)
    ledger.load_runs(tables.responses, scratch_lake, run_ts)
    return ledger.read_ledger(spark, scratch_lake)


def withdrawal_preview(
    spark: SparkSession, tables_dir: str, batches: Sequence[str] = _BAD_BATCHES
) -> DataFrame:
    """Load all of Bronze and return the Gold rows that withdrawing ``batches`` would delete or replace."""
    scratch_lake = create_empty_lake(spark)
    lake.load(Tables(spark, tables_dir).bronze, scratch_lake, EXPORTED_AT)
    return recovery.preview_withdrawal(spark, scratch_lake, batches)


def withdraw_bad_batches(
    spark: SparkSession,
    tables_dir: str,
    batches: Sequence[str] = _BAD_BATCHES,
    run_ts: datetime = EXPORTED_AT + timedelta(days=1),
) -> DataFrame:
    """Load all of Bronze into an empty lake, withdraw ``batches`` and return Gold."""
    scratch_lake = create_empty_lake(spark)
    lake.load(Tables(spark, tables_dir).bronze, scratch_lake, EXPORTED_AT)
    recovery.withdraw_batches(spark, scratch_lake, batches, run_ts)
    return read_gold(spark, scratch_lake.gold)


def reinstate_withdrawn_batches(
    spark: SparkSession,
    tables_dir: str,
    bad: Sequence[str] = _BAD_BATCHES,
    mistaken: Sequence[str] = ("measurements_20240303*",),
    run_ts: datetime = EXPORTED_AT + timedelta(days=2),
) -> DataFrame:
    """Load an empty lake, withdraw ``bad`` and ``mistaken``, reinstate ``mistaken`` a day later and return Gold."""
    bronze_df = Tables(spark, tables_dir).bronze
    scratch_lake = create_empty_lake(spark)
    lake.load(bronze_df, scratch_lake, EXPORTED_AT)
    recovery.withdraw_batches(
        spark, scratch_lake, [*bad, *mistaken], run_ts - timedelta(days=1)
    )
    recovery.reinstate_batches(bronze_df, scratch_lake, mistaken, run_ts)
    return read_gold(spark, scratch_lake.gold)


def rename_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return candidate key renames for the quarantined items, with the number of items each would recover."""
    scratch_lake = create_empty_lake(spark)
    extract.quarantine_rejected_items(
        Tables(spark, tables_dir).responses, scratch_lake.quarantine
    )
    return recovery.suggest_renames(spark, scratch_lake)


def replay_quarantine_to_gold(
    spark: SparkSession,
    tables_dir: str,
    renames: Mapping[str, Sequence[str]] = _DRIFTED_KEYS,
    run_ts: datetime = EXPORTED_AT,
) -> DataFrame:
    """Quarantine the rejected items, replay them with ``renames`` and return the rows inserted into Gold."""
    tables = Tables(spark, tables_dir)
    scratch_lake = create_lake_with_gold(tables)
    extract.quarantine_rejected_items(tables.responses, scratch_lake.quarantine)
    before_df = read_gold(spark, scratch_lake.gold)
    recovery.replay_quarantine(spark, scratch_lake, renames, run_ts)
    return read_appended_rows(before_df, scratch_lake.gold)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all dashboard tables and read back the headline KPIs."""
    output_path = create_scratch_folder(spark, "dashboard")
    publish.refresh_dashboard(Tables(spark, tables_dir).gold, output_path)
    return spark.read.parquet(f"{output_path}/headline_figures")


def newest_first_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all Gold rows, numbered from newest to oldest, and read them back."""
    output_path = f"{create_scratch_folder(spark, 'export')}/rows"
    publish.export_newest_first(Tables(spark, tables_dir).gold, output_path)
    return spark.read.parquet(output_path)


def daily_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily station summary for planners and read it back."""
    tables = Tables(spark, tables_dir)
    output_path = create_scratch_folder(spark, "summary")
    return publish.publish_daily_summary(
        tables.gold, tables.sensors, tables.pollutants, output_path
    )
