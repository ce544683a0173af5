"""Data quality checks on the source data and the medallion layers."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.reports import intake, layers
from sensorlake.sources.tables import Tables


def validate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each item against the data contract, returning the result and converted values."""
    return intake.item_validation_results(Tables(spark, tables_dir).responses)


def run_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count failed requests, total items and valid items per extract run."""
    return intake.run_health(Tables(spark, tables_dir).responses)


def polling_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how often polling each station returned a new reading."""
    return intake.polling_yield(Tables(spark, tables_dir).responses)


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each landing file as loaded, empty, malformed or unfinished."""
    return intake.file_audit(Tables(spark, tables_dir).landing_files)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in source items each day."""
    return intake.schema_drift(Tables(spark, tables_dir).responses)


def batch_novelty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count new, duplicate and unparseable rows in each Bronze batch."""
    return layers.batch_novelty(Tables(spark, tables_dir).bronze)


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find Bronze readings that share a key but have different values."""
    return layers.conflicting_readings(Tables(spark, tables_dir).bronze)


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile row counts, keys and values between Bronze and Gold by date."""
    tables = Tables(spark, tables_dir)
    return layers.layer_reconciliation(tables.bronze, tables.gold)


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise ingestion latency from event time to Gold, per load date."""
    return layers.arrival_lateness(Tables(spark, tables_dir).gold)


def catalog_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag sensors that are not in the catalog, report from the wrong station or have no readings."""
    tables = Tables(spark, tables_dir)
    return layers.catalog_audit(tables.gold, tables.sensors, tables.stations)


def position_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find reported sensor positions far from their station's coordinates, with the likely cause."""
    tables = Tables(spark, tables_dir)
    return layers.position_audit(tables.gold, tables.stations)
