"""Command-line interface: ``python -m sensorlake <job> --option value ...``.

Options are validated before Spark starts. Input tables are Parquet files or directories.
"""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.operators.readings import LOOKBACK_DAYS, MAX_READINGS_PER_STATION
from sensorlake.operators.stations import StationSearch
from sensorlake.plans import extract, gold, lake, ledger, publish, recovery, silver
from sensorlake.queries.catalog import discover_queries
from sensorlake.reports.intake import file_audit
from sensorlake.session import (
    with_small_file_listing,
    session_builder,
    with_batch_tuning,
)
from sensorlake.sources.api import url_transport
from sensorlake.sources.bronze import read_bronze, read_landing_files, stream_bronze
from sensorlake.sources.gold import read_gold
from sensorlake.sources.history import url_history_source
from sensorlake.sources.silver import read_staging
from sensorlake.streaming import dashboard, ingest, monitoring, transit

_TABLE_SCHEMAS = {
    "stations": schemas.STATIONS,
    "sensors": schemas.SENSORS,
    "pollutants": schemas.POLLUTANTS,
    "areas": schemas.SEARCH_AREAS,
    "responses": schemas.RESPONSES,
    "feed": schemas.SOURCE_READINGS,
    "gold": schemas.GOLD,
    "stops": schemas.TRANSIT_STOPS,
    "counts": schemas.TRANSIT_COUNTS,
}


def _require_non_empty(value: str) -> str:
    """Reject blank values, so that an unset shell variable is not accepted as a path."""
    if not value.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return value


def _parse_header(setting: str) -> tuple[str, str]:
    name, _, env_var = setting.partition("=")
    if not os.environ.get(env_var):
        raise argparse.ArgumentTypeError(f"environment variable {env_var!r} is not set")
    return name, os.environ[env_var]


def _parse_rename(setting: str) -> tuple[str, list[str]]:
    key, _, aliases = setting.partition("=")
    return _require_non_empty(key), list(map(_require_non_empty, aliases.split(",")))


def _required_option(description: str) -> dict:
    return {"required": True, "type": _require_non_empty, "help": description}


_CLI_OPTIONS = {
    **{name: _required_option(f"the {name} table") for name in _TABLE_SCHEMAS},
    "landing": _required_option("the Bronze folder"),
    "silver": _required_option("the Silver folder"),
    "root": _required_option("the folder that holds bronze/, silver/ and gold/"),
    "quarantine": _required_option("the folder for rows that are set aside"),
    "output": _required_option("the folder to write to"),
    "checkpoint": _required_option("the folder in which the stream keeps its progress"),
    "tables": _required_option("the folder of exported tables"),
    "name": {
        **_required_option("one of %(choices)s"),
        "choices": discover_queries(),
        "metavar": "NAME",
    },
    "url": _required_option(
        "the source's address, with {location_id} standing for the station"
    ),
    "header": {
        "type": _parse_header,
        "action": "append",
        "default": [],
        "metavar": "NAME=VARIABLE",
        "help": "send a header whose value, such as an API key, is in an environment variable",
    },
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601; by default the present",
    },
    "latitude": {
        "type": float,
        "default": StationSearch.latitude,
        "help": "of the search's centre",
    },
    "longitude": {
        "type": float,
        "default": StationSearch.longitude,
        "help": "of the search's centre",
    },
    "radius-m": {
        "type": float,
        "default": StationSearch.radius_m,
        "help": "of the search",
    },
    "station-limit": {
        "type": int,
        "default": StationSearch.station_limit,
        "help": "stations to poll",
    },
    "days": {"type": int, "default": LOOKBACK_DAYS, "help": "how far back to go"},
    "cap": {
        "type": int,
        "default": MAX_READINGS_PER_STATION,
        "help": "the most readings per station",
    },
    "page-size": {
        "type": int,
        "default": MAX_READINGS_PER_STATION,
        "help": "the most readings per request",
    },
    "buckets": {
        "type": int,
        "required": True,
        "help": "of Gold's keys; the same in every run",
    },
    "batch": {
        **_required_option("a batch id, or the beginning of some followed by *"),
        "action": "append",
    },
    "rename": {
        **_required_option("other names of one of the contract's keys, by precedence"),
        "type": _parse_rename,
        "action": "append",
        "metavar": "KEY=OTHER,...",
    },
    "strict": {"action": "store_true", "help": "fail on an unreadable time"},
    "keep-repeats": {
        "action": "store_true",
        "help": "insert every copy of a new reading",
    },
    "table": {"help": "also declare the layer in the catalog, under this name"},
    "every": {
        "help": 'keep running at an interval such as "1 minute"; by default, run once'
    },
}
_SEARCH_OPTIONS = "latitude longitude radius-m station-limit"

Job = Callable[[SparkSession, Namespace], StreamingQuery | None]
_JOBS: dict[str, tuple[Job, list[str]]] = {}


def _register_job(name: str, option_names: str) -> Callable[[Job], Job]:
    """Register a job and its space-separated CLI options. The job's docstring is used as its help text."""

    def decorator(job: Job) -> Job:
        _JOBS[name] = job, option_names.split()
        return job

    return decorator


def _read(spark: SparkSession, args: Namespace, *table_names: str) -> list[DataFrame]:
    return [
        spark.read.schema(_TABLE_SCHEMAS[name]).parquet(getattr(args, name))
        for name in table_names
    ]


def _read_stream(spark: SparkSession, args: Namespace, table_name: str) -> DataFrame:
    return spark.readStream.schema(_TABLE_SCHEMAS[table_name]).parquet(
        getattr(args, table_name)
    )


def _build_search(args: Namespace) -> StationSearch:
    return StationSearch(
        args.latitude, args.longitude, args.radius_m, args.station_limit
    )


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now(UTC)


@_register_job("extract", f"stations url header landing run-time {_SEARCH_OPTIONS}")
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Poll the nearest stations and ingest their valid readings into Bronze."""
    (stations_df,) = _read(spark, args, "stations")
    transport = url_transport(args.url, dict(args.header))
    extract.extract_live(
        stations_df, transport, args.landing, _get_run_time(args), _build_search(args)
    )


@_register_job("extract-history", "stations url header landing run-time days page-size")
def _extract_history(spark: SparkSession, args: Namespace) -> None:
    """Ingest each station's recent history. The URL also accepts {since}, {limit} and {page}."""
    (stations_df,) = _read(spark, args, "stations")
    source = url_history_source(args.url, dict(args.header))
    extract.extract_history(
        stations_df,
        source,
        args.landing,
        _get_run_time(args),
        args.days,
        args.page_size,
    )


@_register_job("extract-recorded", f"stations responses landing {_SEARCH_OPTIONS}")
def _extract_recorded(spark: SparkSession, args: Namespace) -> None:
    """Ingest the nearest stations' readings from recorded responses, one batch per run."""
    tables = _read(spark, args, "stations", "responses")
    extract.extract_recorded(*tables, args.landing, _build_search(args))


@_register_job("extract-feed", "areas stations feed landing run-time")
def _extract_feed(spark: SparkSession, args: Namespace) -> None:
    """Land the latest reading of every sensor in a search area, from a table of readings."""
    tables = _read(spark, args, "areas", "stations", "feed")
    extract.extract_feed(*tables, args.landing, _get_run_time(args))


@_register_job("quarantine", "responses quarantine")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine items that violate the data contract, with their rejection reasons."""
    extract.quarantine_rejected_items(*_read(spark, args, "responses"), args.quarantine)


@_register_job("audit-landing", "landing output")
def _audit_landing(spark: SparkSession, args: Namespace) -> None:
    """Write the ingestion status of each file uploaded by a collector to a new directory."""
    file_audit(read_landing_files(spark.read, args.landing)).write.parquet(args.output)


@_register_job("silver", "landing silver strict table")
def _rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from all of Bronze."""
    silver.bronze_to_silver(
        spark, args.landing, args.silver, strict=args.strict, table=args.table
    )


@_register_job("silver-refresh", "landing silver table")
def _refresh_silver(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load missing batches into Silver."""
    silver.refresh_silver(
        read_bronze(spark, args.landing), args.silver, table=args.table
    )


@_register_job("gold", "silver gold run-time keep-repeats table")
def _load_gold(spark: SparkSession, args: Namespace) -> None:
    """Insert new readings from Silver into Gold."""
    options = {"dedupe": not args.keep_repeats, "table": args.table}
    gold.silver_to_gold(spark, args.silver, args.gold, _get_run_time(args), **options)


@_register_job("gold-bucketed", "silver gold run-time buckets")
def _load_gold_bucketed(spark: SparkSession, args: Namespace) -> None:
    """Insert new readings from Silver into Gold, using bucketing to avoid shuffling Gold's keys."""
    gold.merge_gold_bucketed(
        read_staging(spark, args.silver), args.gold, args.buckets, _get_run_time(args)
    )


@_register_job("gold-upsert", "silver gold run-time")
def _upsert_gold(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and corrected readings from Silver into Gold."""
    gold.upsert_gold(read_staging(spark, args.silver), args.gold, _get_run_time(args))


@_register_job("gold-backfill", "feed gold run-time days cap")
def _backfill_gold(spark: SparkSession, args: Namespace) -> None:
    """Backfill Gold with missing readings from the source's recent history."""
    gold.backfill_gold(
        *_read(spark, args, "feed"), args.gold, _get_run_time(args), args.days, args.cap
    )


@_register_job("gold-repair", "gold quarantine")
def _repair_gold(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate Gold and rewrite each reading to the correct date partition."""
    gold.repair_gold(spark, args.gold, args.quarantine)


@_register_job("gold-compact", "gold")
def _compact_gold(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that frequent loads create in Gold."""
    gold.compact_gold(spark, args.gold)


@_register_job("run", "responses root run-time")
def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Load recorded responses through Bronze and Silver into Gold."""
    lake.responses_to_gold(
        *_read(spark, args, "responses"), lake.Lake(args.root), _get_run_time(args)
    )


@_register_job("load", "root run-time")
def _load_full(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from all of Bronze and merge it into Gold."""
    lake_paths = lake.Lake(args.root)
    lake.load(read_bronze(spark, lake_paths.landing), lake_paths, _get_run_time(args))


@_register_job("load-changes", "root run-time")
def _load_incremental(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new batches into Silver and Gold, reading only the affected date partitions."""
    lake_paths = lake.Lake(args.root)
    lake.load_changes(
        read_bronze(spark, lake_paths.landing), lake_paths, _get_run_time(args)
    )


@_register_job("load-runs", "responses root run-time")
def _load_runs(spark: SparkSession, args: Namespace) -> None:
    """Load recorded runs that are not yet in the ledger through to Gold, and record their counts."""
    ledger.load_runs(
        *_read(spark, args, "responses"), lake.Lake(args.root), _get_run_time(args)
    )


@_register_job("preview-withdrawal", "root batch output")
def _preview_withdrawal(spark: SparkSession, args: Namespace) -> None:
    """Write the Gold rows that withdrawing the given batches would delete or replace to a new directory."""
    recovery.preview_withdrawal(spark, lake.Lake(args.root), args.batch).write.parquet(
        args.output
    )


@_register_job("withdraw", "root batch run-time")
def _withdraw_batches(spark: SparkSession, args: Namespace) -> None:
    """Remove bad batches from Silver and Gold, and exclude them from future loads."""
    recovery.withdraw_batches(
        spark, lake.Lake(args.root), args.batch, _get_run_time(args)
    )


@_register_job("reinstate", "root batch run-time")
def _reinstate_batches(spark: SparkSession, args: Namespace) -> None:
    """Restore mistakenly withdrawn batches to Silver and Gold."""
    lake_paths = lake.Lake(args.root)
    bronze_df = read_bronze(spark, lake_paths.landing, with_withdrawn=True)
    recovery.reinstate_batches(bronze_df, lake_paths, args.batch, _get_run_time(args))


@_register_job("suggest-renames", "root output")
def _suggest_renames(spark: SparkSession, args: Namespace) -> None:
    """Write the key renames that would recover quarantined items to a new directory."""
    recovery.suggest_renames(spark, lake.Lake(args.root)).write.parquet(args.output)


@_register_job("replay", "root rename run-time")
def _replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Replay quarantined items that satisfy the data contract once their keys are renamed."""
    recovery.replay_quarantine(
        spark, lake.Lake(args.root), dict(args.rename), _get_run_time(args)
    )


@_register_job("dashboard", "gold output")
def _write_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's KPIs, map points, time series and latest rows."""
    publish.refresh_dashboard(read_gold(spark, args.gold), args.output)


@_register_job("export", "gold output")
def _export_gold(spark: SparkSession, args: Namespace) -> None:
    """Export all of Gold to a new directory, newest first, with row numbers."""
    publish.export_newest_first(read_gold(spark, args.gold), args.output)


@_register_job("daily-summary", "gold sensors pollutants output")
def _write_daily_summary(spark: SparkSession, args: Namespace) -> None:
    """Write the daily summary per station and pollutant."""
    dimension_tables = _read(spark, args, "sensors", "pollutants")
    publish.publish_daily_summary(
        read_gold(spark, args.gold), *dimension_tables, args.output
    )


@_register_job("query", "name tables output")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of exported tables and write the result to a new directory."""
    discover_queries()[args.name](spark, args.tables).write.parquet(args.output)


@_register_job("stream-bronze", "responses landing checkpoint every")
def _stream_bronze(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream valid readings from incoming responses into Bronze."""
    responses_df = _read_stream(spark, args, "responses")
    return ingest.responses_to_bronze(
        responses_df, args.landing, args.checkpoint, args.every
    )


@_register_job("stream-silver", "landing silver checkpoint every")
def _stream_silver(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append each new Bronze file to Silver."""
    return ingest.files_to_silver(
        spark, args.landing, args.silver, args.checkpoint, args.every
    )


@_register_job("stream-gold", "landing gold checkpoint every")
def _stream_gold(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Merge Bronze rows into Gold as they arrive."""
    return ingest.files_to_gold(
        spark, args.landing, args.gold, args.checkpoint, args.every
    )


@_register_job("stream-kpis", "gold output every")
def _stream_kpis(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the dashboard KPIs."""
    return dashboard.maintain_kpis(
        _read_stream(spark, args, "gold"), args.output, args.every
    )


@_register_job("stream-latest", "landing output every")
def _stream_latest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the latest reading per sensor."""
    return dashboard.maintain_latest_readings(
        stream_bronze(spark, args.landing), args.output, args.every
    )


@_register_job("stream-hourly", "gold sensors output every")
def _stream_hourly(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain hourly aggregates per station and pollutant."""
    tables = _read_stream(spark, args, "gold"), *_read(spark, args, "sensors")
    return monitoring.maintain_hourly_means(*tables, args.output, args.every)


@_register_job("stream-alerts", "gold sensors pollutants output every")
def _stream_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain alerts for sensors that stay above their limit."""
    tables = _read_stream(spark, args, "gold"), *_read(
        spark, args, "sensors", "pollutants"
    )
    return monitoring.maintain_limit_alerts(*tables, args.output, args.every)


@_register_job("stream-sessions", "gold output every")
def _stream_sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain each station's uptime sessions."""
    return monitoring.maintain_station_sessions(
        _read_stream(spark, args, "gold"), args.output, args.every
    )


@_register_job("stream-transit", "counts gold stops stations sensors output every")
def _stream_transit(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain an hourly join of transit boardings with nearby PM2.5 readings."""
    streams = _read_stream(spark, args, "counts"), _read_stream(spark, args, "gold")
    static_tables = _read(spark, args, "stops", "stations", "sensors")
    return transit.maintain_transit_join(
        *streams, *static_tables, args.output, args.every
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``. Exit with an error if a required option is missing."""
    parser = argparse.ArgumentParser(
        prog="sensorlake", description="Jobs for a lake of readings."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, option_names) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option_name in option_names:
            subparser.add_argument(f"--{option_name}", **_CLI_OPTIONS[option_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job, _ = _JOBS[args.job]
    spark = session_builder(f"sensorlake {args.job}").getOrCreate()
    with with_batch_tuning(spark), (
        with_small_file_listing(spark) if job is _stream_silver else nullcontext()
    ):
        query = job(spark, args)
        if query is not None:
            query.awaitTermination()
