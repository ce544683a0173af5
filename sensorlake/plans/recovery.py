"""Recovery jobs: withdraw or reinstate batches, and replay quarantined items."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.operators.contract import (
    find_rename_candidates,
    validate_contract,
    with_aliases,
)
from sensorlake.operators.readings import (
    add_audit_timestamp,
    dedupe_readings,
    flatten_readings,
    transform_to_silver,
)
from sensorlake.plans.extract import parse_stored_items
from sensorlake.plans.gold import (
    insert_readings,
    filter_keyed_readings,
    merge_gold,
    find_missing_readings,
    read_gold_for_dates,
)
from sensorlake.plans.lake import Lake
from sensorlake.plans.silver import refresh_silver
from sensorlake.schemas import (
    BRONZE,
    GOLD,
    POSITION_COLUMNS,
    READING_KEY,
    REJECTED_ITEMS,
)
from sensorlake.sources.bronze import (
    read_bronze,
    read_matching_deliveries,
    write_bronze,
)
from sensorlake.sources.gold import create_gold, rewrite_gold
from sensorlake.sources.partitioned import (
    recover_rewrites,
    prune_to_ingest_dates,
    get_partition_folders,
    read_parquet,
    rewrite_partitions,
)
from sensorlake.sources.scratch import materialize
from sensorlake.sources.silver import (
    validate_silver_folder,
    read_silver,
    rewrite_silver,
)
from sensorlake.sources.withdrawals import (
    validate_batch_patterns,
    matches_batch_patterns,
    track_reinstatement,
    track_withdrawal,
    get_withdrawn_patterns,
    exclude_withdrawn,
)

# Columns that distinguish versions of the same reading.
_VERSION_COLUMNS = ["measurement_value", *POSITION_COLUMNS]
_UPDATE_COLUMNS = [*_VERSION_COLUMNS, "last_updated"]
_QUARANTINE_SCHEMA = StructType([*REJECTED_ITEMS, BRONZE["batch_id"]])


def withdraw_batches(
    spark: SparkSession,
    lake: Lake,
    batches: Iterable[str],
    run_ts: datetime | None = None,
) -> None:
    """Remove ``batches`` from Silver and Gold and exclude them from future loads.

    An entry ending in ``*`` matches by prefix. Each Gold row is attributed to the earliest batch in
    Silver or Bronze with the same key, value and position. If that batch is withdrawn, the row is
    replaced with the one a merge of the remaining batches would insert, stamped with the run time,
    or deleted if they lack its key. Other rows are unchanged, and only the affected date partitions
    are rewritten. Bronze files are retained.

    The job is idempotent and safe to rerun after a failure at any point. A Silver table written by a
    stream is rejected up front, because its metadata log would still reference the replaced files.
    """
    validate_silver_folder(spark, lake.silver)
    create_gold(spark, lake.gold)
    recover_rewrites(spark, lake.silver)
    with track_withdrawal(spark, lake.landing, batches) as patterns:
        is_withdrawn = matches_batch_patterns(patterns)
        # Update Gold first, while Silver still holds the lineage of its rows.
        _apply_changes(
            _find_withdrawal_changes(
                _read_rows_for_dates(spark, lake, is_withdrawn), is_withdrawn, run_ts
            ),
            lake.gold,
        )
        if dates := get_partition_folders(
            read_silver(spark, lake.silver).filter(is_withdrawn), "ingest_date"
        ):
            rewrite_silver(
                read_silver(spark, lake.silver, dates).filter(~is_withdrawn),
                lake.silver,
                dates,
            )


def preview_withdrawal(
    spark: SparkSession, lake: Lake, batches: Iterable[str]
) -> DataFrame:
    """Return the Gold rows that :func:`withdraw_batches` would change, without applying or recording the withdrawal.

    Each row includes its source ``batch_id`` and an ``action`` of "delete" or "replace".
    Replacements also have ``new_measurement_value``, ``new_latitude`` and ``new_longitude``.
    """
    is_withdrawn = matches_batch_patterns(validate_batch_patterns(batches))
    changes_df = _find_withdrawal_changes(
        _read_rows_for_dates(spark, lake, is_withdrawn), is_withdrawn, None
    )
    return _join_changes(
        read_gold_for_dates(changes_df, lake.gold), changes_df, "inner"
    ).select(
        *GOLD.names,
        "batch_id",
        F.when(F.col("successor").isNull(), "delete")
        .otherwise("replace")
        .alias("action"),
        *(F.col("successor")[name].alias(f"new_{name}") for name in _VERSION_COLUMNS),
    )


def reinstate_batches(
    bronze: DataFrame,
    lake: Lake,
    batches: Iterable[str],
    run_ts: datetime | None = None,
) -> None:
    """Undo the withdrawal of ``batches``. ``bronze`` must include the withdrawn rows.

    Their rows are restored to Silver, and keys missing from Gold on their dates are inserted. Unlike a
    regular load, this also reverts rows that were replaced with versions from later batches, wherever
    the value or position differs. Inserted and updated rows are stamped with the run time.

    Safe to rerun after a failure at any point. This is a no-op for batches that are not withdrawn.
    """
    spark = bronze.sparkSession
    validate_silver_folder(spark, lake.silver)
    with track_reinstatement(spark, lake.landing, batches) as is_reinstated:
        create_gold(spark, lake.gold)
        if not refresh_silver(bronze.filter(is_reinstated), lake.silver).isEmpty():
            source_df = _read_rows_for_dates(spark, lake, is_reinstated)
            _apply_changes(
                _find_reinstatement_changes(source_df, is_reinstated, run_ts), lake.gold
            )
            merge_gold(source_df, lake.gold, run_ts)


def _read_rows_for_dates(spark: SparkSession, lake: Lake, chosen: Column) -> DataFrame:
    """Read all rows for the ingest dates that have a row matching ``chosen``.

    Bronze is read as well as Silver, because streaming loads into Gold bypass Silver.
    """
    bronze_df = read_bronze(spark, lake.landing, with_withdrawn=True)
    active_df = bronze_df.filter(
        ~matches_batch_patterns(get_withdrawn_patterns(spark, lake.landing))
    )
    source_df = read_silver(spark, lake.silver).unionByName(
        transform_to_silver(active_df)
    )
    return materialize(
        prune_to_ingest_dates(source_df, source_df.filter(chosen)), "known"
    )


def _find_withdrawal_changes(
    source_df: DataFrame, is_withdrawn: Column, run_ts: datetime | None
) -> DataFrame:
    """Return each ``version`` of a key first seen in a withdrawn batch, with its ``successor`` or null."""
    readings_df = filter_keyed_readings(source_df)
    versions_df = readings_df.groupBy(*READING_KEY, _version_struct()).agg(
        F.min("batch_id").alias("batch_id")
    )
    successors_df = _as_successors(
        dedupe_readings(readings_df.filter(~is_withdrawn)), run_ts
    )
    return materialize(
        versions_df.filter(is_withdrawn).join(successors_df, READING_KEY, "left"),
        "withdrawn",
    )


def _find_reinstatement_changes(
    source_df: DataFrame, is_reinstated: Column, run_ts: datetime | None
) -> DataFrame:
    """Return each ``version`` of a key that a reinstated batch supersedes, with its ``successor``."""
    readings_df = filter_keyed_readings(source_df)
    versions_df = dedupe_readings(readings_df.filter(~is_reinstated)).select(
        *READING_KEY, _version_struct(), "batch_id"
    )
    successors_df = _as_successors(
        dedupe_readings(readings_df).filter(is_reinstated), run_ts
    )
    is_changed = F.col("version") != F.col("successor").dropFields("last_updated")
    return materialize(
        versions_df.join(successors_df, READING_KEY).filter(is_changed), "reinstated"
    )


def _as_successors(deduped_df: DataFrame, run_ts: datetime | None) -> DataFrame:
    return add_audit_timestamp(deduped_df, run_ts).select(
        *READING_KEY, F.struct(*_UPDATE_COLUMNS).alias("successor")
    )


def _join_changes(gold_df: DataFrame, changes_df: DataFrame, how: str) -> DataFrame:
    return gold_df.select("*", _version_struct()).join(
        changes_df, [*READING_KEY, "version"], how
    )


def _apply_changes(changes_df: DataFrame, gold: str) -> None:
    if dates := get_partition_folders(
        _join_changes(read_gold_for_dates(changes_df, gold), changes_df, "left_semi"),
        "ingest_date",
    ):
        has_successor = F.col("successor").isNotNull()
        updates = {
            name: F.when(has_successor, F.col("successor")[name]).otherwise(F.col(name))
            for name in _UPDATE_COLUMNS
        }
        joined_df = _join_changes(
            read_parquet(changes_df.sparkSession, gold, GOLD, dates), changes_df, "left"
        )
        rewrite_gold(
            joined_df.filter(F.col("batch_id").isNull() | has_successor).withColumns(
                updates
            ),
            gold,
            dates,
        )


def _version_struct() -> Column:
    return F.struct(*_VERSION_COLUMNS).alias("version")


def suggest_renames(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the key renames that would let :func:`replay_quarantine` recover items.

    Each row gives the number of ``items`` that pass validation with ``other_key`` as the only alias for
    ``contract_key``, and the first and last run they appeared in. Every key of a compatible type is
    listed, so review the results manually. A small ``edit_distance`` (case-insensitive) suggests a
    spelling change.
    """
    candidates_df = find_rename_candidates(
        parse_stored_items(read_parquet(spark, lake.quarantine, _QUARANTINE_SCHEMA))
    )
    return (
        candidates_df.groupBy("contract_key", "other_key")
        .agg(
            F.count("*").alias("items"),
            F.min("run_ts").alias("first_run"),
            F.max("run_ts").alias("last_run"),
        )
        .withColumn(
            "edit_distance",
            F.levenshtein(F.lower("contract_key"), F.lower("other_key")),
        )
    )


def replay_quarantine(
    spark: SparkSession,
    lake: Lake,
    renames: Mapping[str, Sequence[str]],
    run_ts: datetime | None = None,
) -> None:
    """Load the quarantined items that pass the contract once key aliases are applied.

    ``renames`` maps each key to its aliases in order of precedence, e.g. ``{"sensorsId": ["sensorId"]}``.
    Aliases apply only when the key itself is absent. Recovered items are written to Bronze under their
    original batch and loaded into Silver. Reading keys missing from Gold are inserted from their
    earliest run; existing rows are never updated.

    Items are removed from quarantine last, so an interrupted replay is safe to rerun. Items that still
    fail remain quarantined, and a second replay is a no-op. If a run is quarantined again, only readings
    that no earlier replay wrote are added to its batch.
    """
    contract = with_aliases(renames)
    recover_rewrites(spark, lake.quarantine)
    is_recoverable = F.forall(
        F.split("reasons", ","), lambda key: key.isin(list(renames))
    )
    candidates_df = (
        read_parquet(spark, lake.quarantine, _QUARANTINE_SCHEMA)
        .filter(is_recoverable)
        .select("*", _quarantine_item_key())
    )
    recovered_df = materialize(
        flatten_readings(
            validate_contract(parse_stored_items(candidates_df), contract)
        ),
        "recovered",
    )
    batch_partitions = get_partition_folders(recovered_df, "batch_id")
    if not batch_partitions:
        return

    active_df = exclude_withdrawn(recovered_df, lake.landing)
    new_bronze_df = recovered_df.select(*BRONZE.names).exceptAll(
        read_matching_deliveries(spark, lake.landing, "replay-*")
    )
    write_bronze(
        materialize(new_bronze_df, "unlanded"),
        lake.landing,
        delivery=f"replay-{uuid4().hex}",
    )
    refresh_silver(active_df, lake.silver)
    create_gold(spark, lake.gold)
    insert_readings(
        find_missing_readings(
            transform_to_silver(active_df), lake.gold, first_by=["run_ts"]
        ),
        lake.gold,
        run_ts,
    )

    quarantined_df = read_parquet(
        spark, lake.quarantine, _QUARANTINE_SCHEMA, batch_partitions
    ).select("*", _quarantine_item_key())
    remaining_df = quarantined_df.join(
        recovered_df.select("entry"), "entry", "left_anti"
    ).drop("entry")
    rewrite_partitions(remaining_df, lake.quarantine, "batch_id", batch_partitions)


def _quarantine_item_key() -> Column:
    """Build a composite key that identifies a quarantined item even if response IDs are null or duplicated."""
    return F.struct("batch_id", "response_id", "item_index", F.xxhash64("item")).alias(
        "entry"
    )
