"""Load extract runs through to Gold, recording each run's item counts in an audit ledger.

Counts are collected as observed metrics while the rows are written, so they need no extra scan.
They are observed in the final stage of each write, where Spark counts a task once even if it is retried.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import parse_instant
from sensorlake.operators.contract import check_contract, extract_response_items
from sensorlake.operators.readings import flatten_readings, add_batch_id
from sensorlake.plans.gold import insert_readings, find_missing_readings
from sensorlake.plans.lake import Lake
from sensorlake.plans.silver import refresh_silver
from sensorlake.schemas import BRONZE, LEDGER
from sensorlake.sources.bronze import read_bronze, write_bronze
from sensorlake.sources.gold import create_gold
from sensorlake.sources.partitioned import get_partition_folders, read_parquet
from sensorlake.sources.scratch import materialize
from sensorlake.sources.silver import read_silver

# Limit the runs per pass, because each one adds a few counters that are evaluated for every row.
RUNS_PER_PASS = 32


def load_runs(responses: DataFrame, lake: Lake, run_ts: datetime | None = None) -> None:
    """Load the runs in ``responses`` that are not yet in the ledger, oldest first, and record each one.

    An entry counts the run's ``accepted`` and ``rejected`` items, the accepted items with an
    ``unreadable`` timestamp, and the rows ``inserted`` into Gold. A failed or empty run has zero counts.
    A run must be complete when it is first loaded, and responses without a ``run_ts`` are ignored.

    Counts are staged before the Gold write and committed to the ledger afterwards. A load interrupted
    in between is completed by the next one, using the staged counts. Reruns are idempotent.
    """
    spark = responses.sparkSession
    for delivery, runs in _group_new_runs(
        _collect_runs(responses), _collect_runs(read_ledger(spark, lake))
    ):
        run_filter = F.col("run_ts").isin(
            [F.timestamp_micros(F.lit(run.micros)) for run in runs]
        )
        batch_ids = [run.batch_id for run in runs]
        item_counts = _land_valid_items(
            responses.filter(run_filter), lake, batch_ids, delivery
        )

        batch_filter = F.col("batch_id").isin(batch_ids)
        changes = refresh_silver(
            read_bronze(spark, lake.landing).filter(batch_filter), lake.silver
        )
        silver = read_silver(
            spark, lake.silver, get_partition_folders(changes, "ingest_date")
        ).filter(batch_filter)
        create_gold(spark, lake.gold)
        new_readings, insert_counts = _materialize_with_counts(
            find_missing_readings(silver, lake.gold), batch_ids, F.lit(True)
        )

        staging_path = f"{lake.ledger}/_drafts"
        entries = spark.createDataFrame(
            zip((run.micros for run in runs), *item_counts, *insert_counts),
            LEDGER.names,
        )
        entries = entries.withColumn("run_ts", F.timestamp_micros("run_ts"))
        _append(
            entries.join(
                read_parquet(spark, staging_path, LEDGER), "run_ts", "left_anti"
            ),
            staging_path,
        )
        insert_readings(new_readings, lake.gold, run_ts)
        _append(
            read_parquet(spark, staging_path, LEDGER).filter(run_filter), lake.ledger
        )


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ledger, which has one row per run completed by :func:`load_runs`."""
    return read_parquet(spark, lake.ledger, LEDGER)


def _collect_runs(rows: DataFrame) -> list[Row]:
    """Collect each run's start time in ``micros`` and its ``batch_id``. The schedule bounds the result size."""
    runs = add_batch_id(rows.select("run_ts").dropna().distinct(), F.col("run_ts"))
    return runs.select(F.unix_micros("run_ts").alias("micros"), "batch_id").collect()


def _group_new_runs(
    incoming_runs: list[Row], loaded_runs: list[Row]
) -> Iterator[tuple[str, list[Row]]]:
    """Yield the new runs in order, in groups that can be written under one deterministic delivery name.

    Runs that start in the same second share a batch id, so each of them gets a separate delivery.
    """
    delivery_counts = Counter(run.batch_id for run in loaded_runs)

    def assign_delivery_name(run: Row) -> str:
        delivery_counts[run.batch_id] += 1
        return f"run-{delivery_counts[run.batch_id]}"

    for delivery, group in groupby(
        sorted(set(incoming_runs) - set(loaded_runs)), assign_delivery_name
    ):
        runs = list(group)
        for start in range(0, len(runs), RUNS_PER_PASS):
            yield delivery, runs[start : start + RUNS_PER_PASS]


def _land_valid_items(
    responses: DataFrame, lake: Lake, batch_ids: Sequence[str], delivery: str
) -> list[list[int]]:
    """Write valid items to Bronze and return the accepted, rejected and unparseable-timestamp counts per batch."""
    items = extract_response_items(
        add_batch_id(responses, F.col("run_ts")).select(
            "batch_id", "http_status", "body"
        )
    )
    is_unparseable = parse_instant("utc_timestamp").isNull().alias("undated")
    checked_df = flatten_readings(check_contract(items)).select(
        *BRONZE.names, "is_valid", is_unparseable
    )
    is_valid = F.col("is_valid")
    checked_df, counts = _materialize_with_counts(
        checked_df, batch_ids, is_valid, ~is_valid, is_valid & F.col("undated")
    )
    write_bronze(checked_df.filter(is_valid), lake.landing, delivery)
    return counts


def _materialize_with_counts(
    rows: DataFrame, batch_ids: Sequence[str], *conditions: Column
) -> tuple[DataFrame, list[list[int]]]:
    """Materialize ``rows`` and return them with the per-batch count of rows matching each condition."""
    observation = Observation()
    counters = (
        F.array(
            *(
                F.count_if(condition & (F.col("batch_id") == batch_id))
                for batch_id in batch_ids
            )
        ).alias(f"met_{index}")
        for index, condition in enumerate(conditions)
    )
    materialized_df = materialize(rows.observe(observation, *counters), "counted")
    return materialized_df, list(map(list, observation.get.values()))


def _append(entries: DataFrame, path: str) -> None:
    """Append ``entries`` as a single file so that the write is atomic."""
    entries.coalesce(1).write.mode("append").parquet(path)
