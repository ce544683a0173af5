"""Idempotent Gold jobs: merge, backfill, upsert, repair and compaction."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import SECONDS_PER_DAY, timestamp_literal, to_utc_date
from sensorlake.functions.values import all_not_null
from sensorlake.operators.ranking import top_per_key
from sensorlake.operators.readings import (
    LOOKBACK_DAYS,
    MAX_READINGS_PER_STATION,
    add_audit_timestamp,
    cap_per_station,
    conform_to_gold,
    dedupe_readings,
    filter_lookback_window,
    measurement_tiebreakers,
    find_new_readings,
)
from sensorlake.plans.extract import check_feed
from sensorlake.schemas import READING_KEY
from sensorlake.sources.gold import (
    append_gold,
    create_gold,
    list_date_folders,
    event_day,
    read_gold,
    read_gold_days,
    refresh_gold_table,
    rewrite_gold,
)
from sensorlake.sources.gold_keys import bucketed_keys
from sensorlake.sources.partitioned import prune_to_ingest_dates, write_if_not_empty
from sensorlake.sources.scratch import materialize
from sensorlake.sources.silver import read_staging

# Beyond this many time ranges, evaluating the scan filter costs more than reading the skipped data.
_MAX_RANGES = 32


def merge_gold(
    silver: DataFrame, gold: str, run_ts: datetime | None = None, *, dedupe: bool = True
) -> None:
    """Insert the ``silver`` rows whose key is not in Gold, regardless of age. Never updates rows.

    Each new key is inserted once, from its earliest batch. Without ``dedupe``, duplicates are
    inserted too, like SQL's ``MERGE ... WHEN NOT MATCHED``. Rows with a null key are dropped, as
    they would be inserted again on every run.
    """
    create_gold(silver.sparkSession, gold)
    if dedupe:
        new_readings = find_missing_readings(silver, gold)
    else:
        source_df = filter_keyed_readings(silver)
        new_readings = find_new_readings(
            source_df, read_gold_for_dates(source_df, gold), "utc_timestamp"
        )
    insert_readings(new_readings, gold, run_ts)


def find_missing_readings(
    silver: DataFrame, gold: str, first_by: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Return the rows to insert: for each key not in Gold, the row with the lowest ``first_by``."""
    source_df = filter_keyed_readings(silver)
    return _anti_join_stored(
        dedupe_readings(source_df, first_by), read_gold_for_dates(source_df, gold)
    )


def merge_gold_bucketed(
    silver: DataFrame, gold: str, buckets: int, run_ts: datetime | None = None
) -> None:
    """Like :func:`merge_gold`, but without shuffling Gold's keys. Suits small loads into large partitions.

    Keys are matched against a bucketed copy, to which each key is added once. Choose ``buckets`` so that
    one bucket of the dates in a load fits in a task, and keep it constant across loads.
    """
    spark = silver.sparkSession
    source_df = filter_keyed_readings(silver)
    create_gold(spark, gold)
    with bucketed_keys(
        read_gold_days(spark, gold, _collect_distinct_days(source_df)), gold, buckets
    ) as gold_keys:
        # Match the source's partition count to the bucket count, or Spark may still shuffle the keys.
        # Use an outer join, because the optimizer would push an anti join below this step.
        deduped_df = dedupe_readings(source_df).repartition(buckets, *READING_KEY)
        joined_df = deduped_df.join(
            gold_keys.withColumn("stored", F.lit(True)), READING_KEY, "left"
        )
        insert_readings(joined_df.filter("stored IS NULL"), gold, run_ts)


def silver_to_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    run_ts: datetime | None = None,
    *,
    dedupe: bool = True,
    table: str | None = None,
) -> None:
    """Merge Silver into Gold through the staging view, and refresh the catalog ``table`` if given."""
    create_gold(spark, gold, table)
    merge_gold(read_staging(spark, silver), gold, run_ts, dedupe=dedupe)
    if table:
        refresh_gold_table(spark, table)


def backfill_gold(
    feed: DataFrame,
    gold: str,
    run_ts: datetime,
    days: int = LOOKBACK_DAYS,
    cap: int = MAX_READINGS_PER_STATION,
) -> None:
    """Backfill each station's latest ``cap`` valid readings from the last ``days``, skipping existing keys."""
    spark = feed.sparkSession
    create_gold(spark, gold)
    recent_df = filter_lookback_window(
        conform_to_gold(check_feed(feed).filter("is_valid")), run_ts, days
    )
    history_df = cap_per_station(
        dedupe_readings(recent_df.drop("is_valid"), first_by=()), cap
    )
    history_df = materialize(history_df, "history")
    insert_readings(
        _anti_join_stored(history_df, read_gold_for_dates(history_df, gold)),
        gold,
        run_ts,
    )


def upsert_gold(silver: DataFrame, gold: str, run_ts: datetime | None = None) -> None:
    """Update corrected values in Gold and insert new readings, using the latest batch for each key.

    An updated row keeps its coordinates and its date. Only date partitions with a correction are
    rewritten; all others are appended to.
    """
    spark = silver.sparkSession
    run_ts = run_ts or datetime.now(UTC)
    create_gold(spark, gold)
    order_by = [F.desc("batch_id"), *measurement_tiebreakers()]
    latest_df = materialize(
        top_per_key(filter_keyed_readings(silver), READING_KEY, order_by, 1), "winners"
    )
    existing_df = read_gold_for_dates(latest_df, gold)

    # Wrap the value in a struct to distinguish an update to null from an unmatched row.
    updates_df = latest_df.select(
        *READING_KEY, F.struct("measurement_value").alias("offer")
    )
    new_value = F.col("offer.measurement_value")
    value_changed = F.col("offer").isNotNull() & ~F.col("measurement_value").eqNullSafe(
        new_value
    )
    corrections = (
        existing_df.join(updates_df, READING_KEY)
        .filter(value_changed)
        .groupBy(*READING_KEY)
        .agg(
            F.first("offer").alias("offer"),
            F.collect_set(F.struct("ingest_date")).alias("dates"),
        )
    )
    corrections = materialize(corrections, "corrections")

    insert_readings(_anti_join_stored(latest_df, existing_df), gold, run_ts)
    if not corrections.isEmpty():
        assignments = {
            "measurement_value": new_value,
            "last_updated": timestamp_literal(run_ts),
        }
        update_exprs = {
            name: F.when(value_changed, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
        corrected_df = (
            prune_to_ingest_dates(
                read_gold(spark, gold), corrections.select(F.inline("dates"))
            )
            .join(corrections, READING_KEY, "left")
            .withColumns(update_exprs)
        )
        rewrite_gold(corrected_df, gold)


def repair_gold(spark: SparkSession, gold: str, quarantine: str) -> None:
    """Deduplicate Gold, keeping each reading's first merged row in the partition for its UTC date.

    Rows with a null key are moved to ``quarantine``. They are written there first, so an interrupted
    run loses no data, and a rerun appends only the rows that are not yet quarantined.
    """
    create_gold(spark, gold)
    existing_df = read_gold(spark, gold)
    has_key = all_not_null(*READING_KEY)
    append_gold(
        existing_df.filter(~has_key).exceptAll(read_gold(spark, quarantine)), quarantine
    )
    deduped_df = dedupe_readings(
        existing_df.filter(has_key).drop("ingest_date"), ["last_updated"]
    )
    rewrite_gold(
        deduped_df.withColumn("ingest_date", to_utc_date("utc_timestamp")),
        gold,
        list_date_folders(spark, gold),
    )


def compact_gold(
    spark: SparkSession, gold: str, small_file_bytes: int = 16 * 2**20
) -> None:
    """Compact the date partitions that appends have left with multiple small files. No rows change."""
    create_gold(spark, gold)
    existing_df = read_gold(spark, gold)
    if not existing_df.inputFiles():
        return
    small_file_rows = existing_df.filter(
        F.col("_metadata.file_size") < small_file_bytes
    )
    fragmented_dates = (
        small_file_rows.groupBy("ingest_date")
        .agg(F.count_distinct("_metadata.file_path").alias("files"))
        .filter(F.col("files") > 1)
    )
    write_if_not_empty(
        prune_to_ingest_dates(existing_df, fragmented_dates),
        lambda df: rewrite_gold(df, gold),
    )


def filter_keyed_readings(silver: DataFrame) -> DataFrame:
    """Conform ``silver`` rows to Gold and drop those with a null in any key column."""
    return (
        conform_to_gold(silver).drop("ingest_date").filter(all_not_null(*READING_KEY))
    )


def insert_readings(readings: DataFrame, gold: str, run_ts: datetime | None) -> None:
    """Append ``readings`` to Gold, partitioned by UTC date, with the run time as ``last_updated``."""
    dated_df = readings.withColumn("ingest_date", to_utc_date("utc_timestamp"))
    append_gold(add_audit_timestamp(dated_df, run_ts), gold, under_utc_dates=True)


def _anti_join_stored(deduped_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop existing keys. Both sides are deduplicated, so the join has no skew and reuses their shuffles."""
    return deduped_df.join(
        existing_df.select(*READING_KEY).distinct(), READING_KEY, "left_anti"
    )


def read_gold_for_dates(readings: DataFrame, gold: str) -> DataFrame:
    """Read the Gold rows that could match ``readings``: those with the same event dates.

    Only the partitions containing such rows are listed, and within them the timestamp filter can
    skip data using Parquet statistics.
    """
    days = _collect_distinct_days(readings)

    def in_day_range(first_day: int, last_day: int) -> Column:
        start, end = (
            F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY))
            for day in (first_day, last_day + 1)
        )
        event_ts = F.col("utc_timestamp")
        return (
            event_ts < end if first_day < 0 else (event_ts >= start) & (event_ts < end)
        )

    range_filters = (
        in_day_range(first_day, last_day)
        for first_day, last_day in _merge_days_into_ranges(days)
    )
    existing_df = read_gold_days(readings.sparkSession, gold, set(days))
    return existing_df.filter(reduce(or_, range_filters, F.lit(False)))


def _collect_distinct_days(readings: DataFrame) -> list[int]:
    return sorted(row[0] for row in readings.select(event_day()).distinct().collect())


def _merge_days_into_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Merge sorted ``days`` into at most ``_MAX_RANGES`` ranges, splitting at the largest gaps."""
    gaps = [
        (next_day - prev_day, prev_day, next_day)
        for prev_day, next_day in pairwise(days)
    ]
    largest_gaps = nlargest(_MAX_RANGES - 1, gaps)
    split_points = [
        (prev_day, next_day) for gap, prev_day, next_day in largest_gaps if gap > 1
    ]
    boundaries = sorted([*days[:1], *chain.from_iterable(split_points), *days[-1:]])
    return list(zip(boundaries[::2], boundaries[1::2]))
