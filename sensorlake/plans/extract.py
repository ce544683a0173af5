"""Extract jobs that validate source data against the data contract and write it to Bronze."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.documents import parse_json_value
from sensorlake.functions.values import all_not_null
from sensorlake.operators.contract import (
    check_contract,
    extract_response_items,
    is_successful_response,
    typed_row_is_valid,
    unnest_results,
    validate_contract,
)
from sensorlake.operators.filters import with_columns_no_pushdown
from sensorlake.operators.joins import fits_broadcast
from sensorlake.operators.ranking import first_per_key
from sensorlake.operators.readings import (
    LOOKBACK_DAYS,
    MAX_READINGS_PER_STATION,
    flatten_readings,
    measurement_tiebreakers,
    latest_first_key,
    parse_timestamp,
    filter_by_stations,
    add_batch_id,
)
from sensorlake.operators.stations import (
    StationSearch,
    select_nearest_stations,
    stations_in_areas,
)
from sensorlake.schemas import BRONZE, FLAT_READING, REJECTED_ITEMS
from sensorlake.sources.api import Transport, fetch_station_payloads
from sensorlake.sources.bronze import write_bronze
from sensorlake.sources.history import HistorySource, fetch_history
from sensorlake.sources.partitioned import WriteMode, read_parquet, write_partitioned
from sensorlake.sources.scratch import materialize


def get_valid_readings(responses: DataFrame) -> DataFrame:
    """Return the valid items in ``responses`` as Bronze rows, with a batch id derived from ``run_ts``."""
    batched_df = add_batch_id(responses, F.col("run_ts")).select(
        "batch_id", "http_status", "body"
    )
    return flatten_readings(
        validate_contract(extract_response_items(batched_df))
    ).select(*BRONZE.names)


def get_rejected_items(responses: DataFrame) -> DataFrame:
    """Return the items that violate the contract as JSON strings, with their rejection ``reasons``."""
    checked_df = check_contract(extract_response_items(responses))
    return checked_df.filter(~F.col("is_valid")).select(
        "response_id",
        "item_index",
        "run_ts",
        "reasons",
        F.to_json("item").alias("item"),
    )


def quarantine_rejected_items(responses: DataFrame, quarantine_path: str) -> None:
    """Write the rejected items to one partition per run. A rerun overwrites its partition."""
    rejected_df = add_batch_id(get_rejected_items(responses), F.col("run_ts"))
    write_partitioned(
        rejected_df, quarantine_path, ["batch_id"], WriteMode.SAME_PARTITIONS
    )


def read_rejected_items(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the items written by :func:`quarantine_rejected_items`."""
    return read_parquet(spark, quarantine_path, REJECTED_ITEMS)


def extract_live(
    stations: DataFrame,
    transport: Transport,
    landing_path: str,
    run_ts: datetime,
    search: StationSearch = StationSearch(),
) -> bool:
    """Poll the nearest stations and write their valid readings to Bronze as one batch.

    A failed request fails the job without writing anything. Returns whether any rows were written.
    """
    responses = fetch_station_payloads(
        select_nearest_stations(stations, search), transport
    )
    items = unnest_results(responses.select("body"))
    return write_bronze(
        add_batch_id(flatten_readings(validate_contract(items)), run_ts), landing_path
    )


def extract_history(
    stations: DataFrame,
    source: HistorySource,
    landing_path: str,
    run_ts: datetime,
    days: int = LOOKBACK_DAYS,
    limit: int = MAX_READINGS_PER_STATION,
) -> DataFrame:
    """Fetch every station's last ``days`` in pages of ``limit`` items, and write the valid ones as one Bronze batch.

    Duplicates and future timestamps are kept. A failed request fails the job without writing anything.
    Returns each ``location_id`` that had any items, valid or not, with its ``page_count``.
    """
    history_df = fetch_history(stations, source, run_ts - timedelta(days=days), limit)
    valid_df = validate_contract(parse_stored_items(history_df.select("item")))
    write_bronze(add_batch_id(flatten_readings(valid_df), run_ts), landing_path)
    return history_df.groupBy("location_id").agg(
        F.count_distinct("page").alias("page_count")
    )


def parse_stored_items(items: DataFrame) -> DataFrame:
    """Parse the JSON string in ``item`` back into a variant."""
    parsed_df = with_columns_no_pushdown(
        items.withColumnRenamed("item", "_text"), item=parse_json_value("_text")
    )
    return parsed_df.drop("_text")


def extract_recorded(
    stations: DataFrame,
    responses: DataFrame,
    landing_path: str,
    search: StationSearch = StationSearch(),
) -> bool:
    """Like :func:`extract_live`, but replay every run in a table of recorded ``responses``.

    A run is skipped entirely if a request for any of the selected stations failed.
    """
    # The collect is bounded by the station limit, and literal ids are pushed down to the responses scan.
    station_ids = [
        station.location_id
        for station in select_nearest_stations(stations, search).collect()
    ]
    station_responses = responses.filter(F.col("location_id").isin(station_ids))
    failed_runs = (
        station_responses.filter(~is_successful_response()).select("run_ts").distinct()
    )
    return write_bronze(
        get_valid_readings(station_responses.join(failed_runs, "run_ts", "left_anti")),
        landing_path,
    )


def check_feed(feed: DataFrame) -> DataFrame:
    """Flatten a typed ``feed``, add ``is_valid`` and drop rows with an unparseable timestamp."""
    flattened_df = flatten_readings(feed.withColumn("is_valid", typed_row_is_valid()))
    return parse_timestamp(flattened_df).filter(all_not_null("timestamp_casted"))


def extract_feed(
    areas: DataFrame,
    stations: DataFrame,
    feed: DataFrame,
    landing_path: str,
    run_ts: datetime,
) -> bool:
    """Land the latest reading of every sensor in any search area, as one batch.

    The latest reading is chosen before it is validated. If it is invalid, the sensor gives
    nothing: an older reading would pass for its current state.
    """
    order_by = [
        latest_first_key("timestamp_casted"),
        ~F.col("is_valid"),
        *measurement_tiebreakers(),
        "utc_timestamp",
    ]
    covered_stations = materialize(
        stations_in_areas(areas, stations).select("location_id").distinct(), "covered"
    )
    readings = check_feed(feed)
    # If the station list is too large to broadcast, join only after deduplication has removed the skew.
    if fits_broadcast(covered_stations):
        readings = filter_by_stations(readings, F.broadcast(covered_stations))
    latest_df = first_per_key(readings, ["location_id", "sensor_id"], order_by)
    valid_df = filter_by_stations(
        latest_df.filter("is_valid"), covered_stations
    ).select(*FLAT_READING.names)
    return write_bronze(
        add_batch_id(materialize(valid_df, "latest"), run_ts), landing_path
    )
