"""End-to-end pipeline for one lake: responses to Bronze, Bronze to Silver, Silver to Gold."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from sensorlake.plans.extract import get_valid_readings
from sensorlake.plans.gold import merge_gold, silver_to_gold
from sensorlake.plans.silver import checksum, rebuild_silver, refresh_silver
from sensorlake.sources.bronze import read_bronze, write_bronze
from sensorlake.sources.partitioned import (
    create_empty_df,
    get_partition_folders,
    read_parquet,
)
from sensorlake.sources.scratch import materialize
from sensorlake.sources.silver import MERGED_BATCHES_FOLDER, read_silver
from sensorlake.sources.withdrawals import exclude_withdrawn


@dataclass(frozen=True)
class Lake:
    """Storage paths for a lake's layers under one ``root``."""

    root: str

    @property
    def landing(self) -> str:
        """Path to the Bronze layer."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Path to the Silver layer."""
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        """Path to the Gold layer."""
        return f"{self.root}/gold"

    @property
    def quarantine(self) -> str:
        """Path to the quarantined rows."""
        return f"{self.root}/quarantine"

    @property
    def ledger(self) -> str:
        """Path to the audit ledger of item counts per extract run."""
        return f"{self.root}/ledger"


def load(bronze: DataFrame, lake: Lake, run_ts: datetime | None = None) -> None:
    """Run a full scheduled load: rebuild Silver from all of ``bronze`` and merge it into Gold.

    Safe to rerun after a failure at any point: Silver is derived, and the merge inserts only
    missing rows. Batches that were withdrawn from the lake are excluded.
    """
    if rebuild_silver(exclude_withdrawn(bronze, lake.landing), lake.silver):
        silver_to_gold(bronze.sparkSession, lake.silver, lake.gold, run_ts)


def load_changes(
    bronze: DataFrame, lake: Lake, run_ts: datetime | None = None
) -> DataFrame:
    """Like :func:`load`, but incremental: process only the dates of batches that are new or have grown.

    A batch is checkpointed as merged only after its rows are in Gold, so an interrupted load is
    completed by the next one. Returns the change set from :func:`refresh_silver`.
    """
    spark = bronze.sparkSession
    checkpoint_path = f"{lake.silver}/{MERGED_BATCHES_FOLDER}"
    bronze = exclude_withdrawn(bronze, lake.landing)
    batches = bronze.groupBy("batch_id").agg(checksum().alias("checksum"))
    batches = materialize(
        batches.subtract(read_parquet(spark, checkpoint_path, batches.schema)),
        "batches",
    )
    if batches.isEmpty():
        return create_empty_df(spark, "ingest_date date, silver_added bigint")
    changes = refresh_silver(bronze.join(batches, "batch_id", "left_semi"), lake.silver)
    merge_gold(
        read_silver(spark, lake.silver, get_partition_folders(changes, "ingest_date")),
        lake.gold,
        run_ts,
    )
    batches.coalesce(1).write.mode("append").parquet(checkpoint_path)
    return changes


def responses_to_gold(
    responses: DataFrame, lake: Lake, run_ts: datetime | None = None
) -> None:
    """Write the valid items in ``responses`` to Bronze and load them into Gold. No-op if there are none."""
    if write_bronze(get_valid_readings(responses), lake.landing):
        load(read_bronze(responses.sparkSession, lake.landing), lake, run_ts)
