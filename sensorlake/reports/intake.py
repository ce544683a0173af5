"""Ingestion reports: item validation, file audits, run health, polling yield and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.documents import is_json_null, object_entries
from sensorlake.functions.times import parse_instant, to_utc_date
from sensorlake.operators.contract import (
    check_contract,
    extract_response_items,
    parse_results,
    is_successful_response,
    validate_contract,
)
from sensorlake.operators.filters import with_columns_no_pushdown
from sensorlake.operators.readings import (
    dedupe_readings,
    flatten_readings,
    parse_bronze_readings,
)
from sensorlake.reports.dashboard import headline_figures
from sensorlake.schemas import FLAT_READING, READING_KEY
from sensorlake.sources.bronze import parse_file_records, is_upload_complete


def item_validation_results(responses: DataFrame) -> DataFrame:
    """Return each item's ``is_valid`` flag and flattened fields, which are null if it is invalid."""
    items = extract_response_items(responses.drop("location_id"))
    return flatten_readings(check_contract(items)).select(
        "response_id",
        "item_index",
        "is_valid",
        *(
            F.when(F.col("is_valid"), F.col(name)).alias(name)
            for name in FLAT_READING.names
        ),
    )


def responses_to_kpis(responses: DataFrame) -> DataFrame:
    """Compute the KPIs that loading ``responses`` would produce, without writing any data."""
    items = extract_response_items(responses.drop("location_id"))
    readings = parse_bronze_readings(flatten_readings(validate_contract(items)))
    return headline_figures(dedupe_readings(readings, ["run_ts"]))


def run_health(responses: DataFrame) -> DataFrame:
    """Count failed and malformed responses, items, and stations with no valid items per run."""
    parsed = with_columns_no_pushdown(
        responses, items=F.when(is_successful_response(), parse_results(responses))
    )
    items = parsed.select(
        "run_ts",
        "location_id",
        (~is_successful_response()).alias("failed"),
        (is_successful_response() & F.col("items").isNull()).alias("malformed"),
        F.posexplode_outer("items").alias("item_index", "item"),
    )
    station_stats = (
        check_contract(items)
        .groupBy("run_ts", "location_id")
        .agg(
            F.count_if(F.coalesce("item_index", F.lit(0)) == 0).alias("responses"),
            F.count_if("failed").alias("failed"),
            F.count_if("malformed").alias("malformed"),
            F.count("item_index").alias("item_count"),
            F.count_if("is_valid").alias("valid_items"),
        )
    )
    count_cols = ["responses", "failed", "malformed", "item_count", "valid_items"]
    return station_stats.groupBy("run_ts").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.count_if(F.col("valid_items") == 0).alias("silent_stations"),
    )


def polling_yield(responses: DataFrame) -> DataFrame:
    """Count how many of each polled station's ``runs`` returned a new reading.

    Slow or offline sensors repeat their last reading, so a station with few ``useful_runs`` can
    be polled less often.
    """
    poll_responses = responses.withColumnRenamed("location_id", "asked_id")
    run_counts = poll_responses.groupBy("asked_id").agg(
        F.count_distinct("run_ts").alias("runs")
    )
    yield_stats = (
        parse_bronze_readings(
            flatten_readings(validate_contract(extract_response_items(poll_responses)))
        )
        .groupBy("asked_id", *READING_KEY)
        .agg(F.min("run_ts").alias("first_run"), F.count("*").alias("copies"))
        .groupBy("asked_id")
        .agg(
            F.count_distinct("first_run").alias("useful_runs"),
            F.sum("copies").alias("readings"),
            F.count("*").alias("distinct_readings"),
            F.max("utc_timestamp").alias("newest_reading"),
        )
    )
    return (
        run_counts.join(yield_stats, "asked_id", "left")
        .fillna(0, ["useful_runs", "readings", "distinct_readings"])
        .withColumnRenamed("asked_id", "location_id")
    )


def file_audit(files: DataFrame) -> DataFrame:
    """Report each landing file's load status, since the Silver job silently skips bad files.

    ``status`` is ``loaded``, ``empty``, ``malformed`` or ``unfinished``. ``unreadable_times``
    counts a loaded file's ``records`` with unparseable timestamps, which do not reach Silver.
    """
    raw_timestamps = F.col("times")
    status = (
        F.when(~is_upload_complete(), "unfinished")
        .when(F.array_size(raw_timestamps) > 0, "loaded")
        .when(raw_timestamps.isNotNull() | (F.col("content") == ""), "empty")
        .otherwise("malformed")
    )
    invalid_timestamps = F.filter(
        raw_timestamps, lambda text: parse_instant(text).isNull()
    )
    timestamps_expr = F.when(
        is_upload_complete(), parse_file_records()["utc_timestamp"]
    )
    return with_columns_no_pushdown(files, times=timestamps_expr).select(
        "file_path",
        status.alias("status"),
        F.octet_length("content").alias("content_bytes"),
        F.coalesce(F.array_size(raw_timestamps), F.lit(0)).alias("records"),
        F.coalesce(F.array_size(invalid_timestamps), F.lit(0)).alias(
            "unreadable_times"
        ),
    )


def _infer_json_type(node: Column) -> Column:
    type_prefix = F.substring(F.schema_of_variant(node), 1, len("ARRAY"))
    type_by_prefix = {
        "OBJEC": "object",
        "ARRAY": "array",
        "STRIN": "string",
        "BOOLE": "boolean",
    }
    json_type = F.create_map(
        *(F.lit(name) for pair in type_by_prefix.items() for name in pair)
    )[type_prefix]
    return (
        F.when(is_json_null(node), "null")
        .when(node.cast("string") == "NaN", "number")
        .otherwise(F.coalesce(json_type, F.lit("number")))
    )


def _extract_typed_paths(item: Column) -> Column:
    """Return an object's distinct ``(key_path, json_type)`` pairs, up to two levels deep."""

    def build_typed_path(path: Column, node: Column) -> Column:
        return F.struct(
            path.alias("key_path"), _infer_json_type(node).alias("json_type")
        )

    def expand_entry(entry: Column) -> Column:
        child_paths = F.transform(
            object_entries(entry["value"]),
            lambda child: build_typed_path(
                F.concat_ws(".", entry["key"], child["key"]), child["value"]
            ),
        )
        parent_path = F.array(build_typed_path(entry["key"], entry["value"]))
        return F.coalesce(F.concat(parent_path, child_paths), parent_path)

    return F.array_distinct(F.flatten(F.transform(object_entries(item), expand_entry)))


def schema_drift(responses: DataFrame) -> DataFrame:
    """Report the key paths and JSON types observed each day, and when each first appeared.

    Items are grouped by schema first, so paths are extracted from only one example per group.
    """
    path_cols = ["key_path", "json_type"]
    item_json = F.to_json("item")
    # A quoted NaN counts as a number but is inferred as a string, so group these items by JSON text.
    schema_key = F.when(item_json.contains("NaN"), item_json).otherwise(
        F.schema_of_variant("item")
    )
    return (
        extract_response_items(responses)
        .groupBy(to_utc_date("run_ts").alias("run_date"), schema_key)
        .agg(
            F.count("*").alias("items"),
            F.min("run_ts").alias("first_seen"),
            F.first("item").alias("example"),
        )
        .select(
            "run_date",
            "items",
            "first_seen",
            F.inline(_extract_typed_paths(F.col("example"))),
        )
        .groupBy("run_date", *path_cols)
        .agg(
            F.sum("items").alias("item_count"), F.min("first_seen").alias("first_seen")
        )
        .withColumn(
            "first_seen", F.min("first_seen").over(Window.partitionBy(*path_cols))
        )
    )
