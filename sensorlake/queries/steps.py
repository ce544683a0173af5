"""Queries that run each pipeline step in isolation against the input tables."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import contract, readings
from sensorlake.operators.stations import select_nearest_stations as nearest_station_ids
from sensorlake.operators.stations import stations_within_radius
from sensorlake.plans import extract
from sensorlake.plans import gold as gold_jobs
from sensorlake.queries import EXPORTED_AT
from sensorlake.queries.jobs import create_empty_lake, create_lake_with_gold
from sensorlake.sources import bronze, gold, silver
from sensorlake.sources.archive import unpack_files
from sensorlake.sources.tables import Tables

_ITEM_KEY = ["response_id", "item_index"]


def _read_response_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract.extract_response_items(Tables(spark, tables_dir).responses).select(
        *_ITEM_KEY, "item"
    )


def limit_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the IDs of the five stations that the extract job polls."""
    return nearest_station_ids(Tables(spark, tables_dir).stations)


def readings_for_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter Bronze to the stations within the search radius."""
    tables = Tables(spark, tables_dir)
    return readings.filter_by_stations(
        tables.bronze, stations_within_radius(tables.stations)
    )


def unnest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode successful responses into one row per item, serialized as JSON."""
    return _read_response_items(spark, tables_dir).withColumn("item", F.to_json("item"))


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast each item's fields to their declared types, returning null where a cast fails."""
    return readings.flatten_readings(
        contract.coerce_types(_read_response_items(spark, tables_dir)).drop("item")
    )


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the flattened items that satisfy the data contract."""
    return readings.flatten_readings(
        contract.validate_contract(_read_response_items(spark, tables_dir))
    )


def flatten_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the nested source feed into the six Bronze columns."""
    return readings.flatten_readings(Tables(spark, tables_dir).feed)


def concat_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union Bronze with the source feed, recording each row's origin in ``feed``."""
    tables = Tables(spark, tables_dir)
    feeds = {"bronze": tables.bronze, "source": readings.flatten_readings(tables.feed)}
    return readings.union_batches(
        *(df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items())
    )


def concat_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union Bronze with the valid readings from all recorded responses."""
    tables = Tables(spark, tables_dir)
    return readings.union_batches(
        tables.bronze, extract.get_valid_readings(tables.responses)
    )


def tag_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the batch ID assigned to each response."""
    responses = Tables(spark, tables_dir).responses
    return readings.add_batch_id(responses, F.col("run_ts")).select(
        "response_id", "batch_id"
    )


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize each Bronze row as a JSON record."""
    return bronze.encode_json(Tables(spark, tables_dir).bronze)


def write_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the Bronze rows as JSON batches and read them back."""
    landing_path = create_empty_lake(spark).landing
    bronze.write_bronze(Tables(spark, tables_dir).bronze, landing_path)
    return bronze.read_bronze(spark, landing_path)


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the archived landing files, including readings with unparseable timestamps."""
    landing_path = create_empty_lake(spark).landing
    unpack_files(Tables(spark, tables_dir).landing_files, landing_path)
    return bronze.read_bronze(spark, landing_path)


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the parsed timestamp to each Bronze row, or null if parsing fails."""
    return readings.parse_timestamp(Tables(spark, tables_dir).bronze)


def partition_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the parsed timestamp and UTC partition date to each Bronze row."""
    return readings.add_ingest_date(parse_timestamp(spark, tables_dir))


def write_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the transformed Bronze rows to Silver and read them back."""
    path = create_empty_lake(spark).silver
    silver.write_silver(
        readings.transform_to_silver(Tables(spark, tables_dir).bronze), path
    )
    return silver.read_silver(spark, path)


def read_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver and read it back through the SQL staging view."""
    path = create_empty_lake(spark).silver
    silver.write_silver(
        readings.transform_to_silver(Tables(spark, tables_dir).bronze), path
    )
    return silver.read_staging(spark, path)


def conform_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the parseable Bronze rows to the Gold column types."""
    return readings.conform_to_gold(
        readings.transform_to_silver(Tables(spark, tables_dir).bronze)
    )


def audit_stamp(
    spark: SparkSession, tables_dir: str, run_ts: datetime = EXPORTED_AT
) -> DataFrame:
    """Conform the parseable Bronze rows to Gold, with ``run_ts`` as the audit timestamp."""
    return readings.add_audit_timestamp(
        conform_gold(spark, tables_dir).drop("batch_id"), run_ts
    )


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate Bronze readings, keeping the first ingested row and an occurrence count."""
    parsed = readings.parse_bronze_readings(Tables(spark, tables_dir).bronze)
    return readings.dedupe_readings(parsed, count_as="copies")


def new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview a merge by returning the Bronze rows that have no match in Gold."""
    tables = Tables(spark, tables_dir)
    parsed = readings.parse_timestamp(tables.bronze)
    return readings.find_new_readings(parsed, tables.gold, "timestamp_casted")


def merge_gold(
    spark: SparkSession, tables_dir: str, run_ts: datetime = EXPORTED_AT
) -> DataFrame:
    """Merge Bronze into Gold and return the inserted rows."""
    tables = Tables(spark, tables_dir)
    path = create_lake_with_gold(tables).gold
    gold_before = gold.read_gold(spark, path)
    gold_jobs.merge_gold(readings.transform_to_silver(tables.bronze), path, run_ts)
    return gold.read_appended_rows(gold_before, path)


def create_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an empty Gold table, load it, and read it back through the catalog."""
    path = create_empty_lake(spark).gold
    table_name = f"gold_{uuid4().hex}"
    gold.create_gold(spark, path, table_name)
    gold.append_gold(Tables(spark, tables_dir).gold, path)
    gold.refresh_gold_table(spark, table_name)
    return gold.read_gold_table(spark, table_name)


def read_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read Gold from its date partitions, with columns in schema order."""
    return gold.read_gold(spark, create_lake_with_gold(Tables(spark, tables_dir)).gold)


def lookback_filter(
    spark: SparkSession, tables_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Filter Gold to the seven-day lookback window."""
    return readings.filter_lookback_window(Tables(spark, tables_dir).gold, as_of)


def cap_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest 1,000 deduplicated Bronze readings per station."""
    parsed = readings.parse_bronze_readings(Tables(spark, tables_dir).bronze)
    return readings.cap_per_station(readings.dedupe_readings(parsed))
