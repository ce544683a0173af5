"""Tests for the physical plan properties that determine whether jobs scale on a large cluster."""

import re
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from sensorlake.operators import joins, ordering
from sensorlake.operators.readings import find_new_readings, transform_to_silver
from sensorlake.operators.spatial import sum_hourly_within_radius
from sensorlake.plans import gold
from sensorlake.plans.extract import get_valid_readings
from sensorlake.queries import (
    dashboard,
    places,
    pollution,
    pollution_sql,
    quality,
    steps,
    transit,
)
from sensorlake.queries import transit_sql
from sensorlake.session import get_task_count, with_batch_tuning
from sensorlake.sources import scratch
from sensorlake.sources.silver import read_staging
from sensorlake.sources.tables import Tables
from tests.comparison import assert_matches_sql
from tests.rows import bronze, make_bronze_row, to_sorted_tuples


def get_physical_plan(df) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1_000)


def test_response_bodies_and_timestamps_are_parsed_once(spark, exported):
    plan = get_physical_plan(
        transform_to_silver(get_valid_readings(Tables(spark, exported).responses))
    )
    assert plan.count("results,ArrayType(VariantType") == 1
    assert plan.count("(?!0000)") == 1
    assert "Python" not in plan


def test_scans_prune_columns_and_push_down_filters(spark, exported):
    plan = get_physical_plan(dashboard.map_points(spark, exported))
    assert (
        "ReadSchema: struct<measurement_value:double,latitude:double,longitude:double>"
        in plan
    )
    assert "IsNotNull(latitude)" in plan and "Exchange" not in plan
    assert "GreaterThanOrEqual(utc_timestamp" in get_physical_plan(
        places.area_weekly_kpis(spark, exported)
    )
    assert "GreaterThanOrEqual(latitude,-23.13" in get_physical_plan(
        steps.limit_stations(spark, exported)
    )


def test_top_n_limits_are_applied_before_shuffle(spark, exported):
    assert "TakeOrderedAndProject" in get_physical_plan(
        dashboard.recent_readings(spark, exported)
    )
    for query in (
        steps.cap_per_station,
        places.map_point_sample,
        pollution.worst_stations_per_day,
    ):
        assert re.search(
            r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, exported))
        )


@pytest.mark.parametrize(
    "query",
    [
        places.nearest_stations_per_area,
        places.area_daily_rollup,
        transit.nearest_station_per_stop,
        transit.transit_latest_reading,
        transit.rider_exposure_by_mode,
        quality.schema_drift_report,
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, exported, configure, query):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(query(spark, exported))
    )


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each shuffle exchange in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    children = plan.children()
    metric = plan.metrics().get("shuffleRecordsWritten")
    child_counts = [
        count
        for i in range(children.size())
        for count in get_shuffle_row_counts(children.apply(i))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


def test_radius_sum_does_not_shuffle_pairs_in_dense_area(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    num_points, num_hours = 2_000, 4
    points_df = spark.range(num_points).selectExpr(
        "id", "10 + id / 1e6 AS latitude", "20d AS longitude"
    )
    hourly_df = points_df.selectExpr(
        "id", f"explode(sequence(1, {num_hours})) AS hour", "1 AS amount"
    )
    sums_df = sum_hourly_within_radius(points_df, points_df, hourly_df, "id", 1_000)
    assert [row.amount for row in sums_df.collect()] == [num_points] * (
        num_points * num_hours
    )
    assert (
        0
        < max(get_shuffle_row_counts(sums_df._jdf.queryExecution().executedPlan()))
        <= 8 * num_points * num_hours
    )


def test_bucketed_merge_shuffles_only_source(spark, tmp_path, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    source_df = transform_to_silver(
        bronze(spark, *(make_bronze_row("2024-01-01", sensor_id=n) for n in range(50)))
    )
    plans = []
    gold.merge_gold(source_df.filter("sensor_id < 30"), str(tmp_path))
    monkeypatch.setattr(
        gold,
        "insert_readings",
        lambda df, *_: plans.append((len(df.collect()), get_physical_plan(df))),
    )
    for num_buckets in (3, 8, 20):
        gold.merge_gold_bucketed(source_df, str(tmp_path), num_buckets)
        inserted_count, plan = plans.pop()
        gold_side = re.split(r"\n +\+- ", plan.split("SortMergeJoin")[1], maxsplit=1)[1]
        assert (
            inserted_count == 20
            and "Bucketed: true" in gold_side
            and "Exchange" not in gold_side
        )


def test_copying_gold_keys_avoids_per_row_regex_and_md5(spark, tmp_path, monkeypatch):
    source_df = transform_to_silver(
        bronze(spark, *(make_bronze_row("2024-01-01", sensor_id=n) for n in range(5)))
    )
    plans = []
    gold.merge_gold(source_df.filter("sensor_id < 3"), str(tmp_path))
    original_insert = DataFrameWriter.insertInto
    monkeypatch.setattr(
        DataFrameWriter,
        "insertInto",
        lambda writer, name: plans.append(get_physical_plan(writer._df))
        or original_insert(writer, name),
    )
    gold.merge_gold_bucketed(source_df, str(tmp_path), 2)
    assert len(plans) == 1 and not re.search("regexp_replace|md5", plans[0])
    assert to_sorted_tuples(gold.read_gold(spark, str(tmp_path)), "sensor_id") == [
        (n,) for n in range(5)
    ]


def test_hot_key_in_merge_source_triggers_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB")
    skewed_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1)
    source_df = spark.range(0, 20_000, numPartitions=8).withColumns(
        {
            "location_id": F.lit(1),
            "sensor_id": skewed_key,
            "utc_timestamp": F.timestamp_seconds(skewed_key),
        }
    )
    source_df = source_df.withColumn("noise", F.sha2(F.col("id").cast("string"), 256))
    new_readings_df = find_new_readings(
        source_df, source_df.filter("id % 20 = 0"), "utc_timestamp"
    )
    assert len(new_readings_df.collect()) == 19_000
    assert "skew=true" in get_physical_plan(new_readings_df)


@pytest.mark.parametrize(
    "query, answer",
    [
        (pollution.hourly_pollutant_matrix, pollution_sql.HOURLY_POLLUTANT_MATRIX),
        (pollution.worst_stations_per_day, pollution_sql.WORST_STATIONS_PER_DAY),
        (transit.rider_exposure_by_mode, transit_sql.RIDER_EXPOSURE),
        (transit.transit_latest_reading, transit_sql.BOARDINGS_WITH_LATEST_READING),
    ],
    ids=["matrix", "worst stations", "exposure", "latest reading"],
)
def test_results_match_when_lookup_is_too_large_to_broadcast(
    spark, awkward, configure, monkeypatch, query, answer
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    result_df = query(spark, awkward)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, answer, awkward)


def test_lookup_join_spreads_duplicate_rows_across_partitions(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    join_key = F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 1_000)
    skewed_df = spark.range(0, 1_500_000, numPartitions=16).select(
        join_key.alias("a"), join_key.alias("b")
    )
    doubles_df = spark.range(900).selectExpr("id AS a", "id * 2 AS double")
    triples_df = spark.range(1, 1_000).selectExpr("id AS b", "id * 3 AS triple")
    joined_df = joins.join_lookups(skewed_df, doubles_df, triples_df)
    correct_count = F.count_if(F.expr("double = 2 * a AND triple = 3 * b"))
    partition_counts = to_sorted_tuples(
        joined_df.groupBy(F.spark_partition_id()).agg(correct_count, F.count("*"))
    )
    expected_count = skewed_df.filter("a BETWEEN 1 AND 899").count()
    assert (
        sum(correct for _, correct, _ in partition_counts)
        == sum(size for *_, size in partition_counts)
        == expected_count
    )
    assert max(size for *_, size in partition_counts) < expected_count / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("rows_per_slice", [10, 1000])
def test_salted_join_counts_keys_once_and_salts_only_hot_keys(
    spark, how, rows_per_slice
):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(300).select(join_key.alias("key"), "id")
    small_df = spark.range(40).select(
        (F.col("id") % 20).alias("key"), F.col("id").alias("partner")
    )
    joined_df = joins.salted_join(
        skewed_df, small_df, ["key"], F.xxhash64("id"), rows_per_slice, how
    )
    plan = get_physical_plan(joined_df)
    assert "Aggregate" not in plan and plan.count("Range (0, 300") == 1
    assert ("SortMergeJoin" in plan) == (rows_per_slice == 10)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(small_df, "key", how).collect()
    )


def test_row_numbers_are_stable_after_losing_shuffle_output_and_cached_blocks(spark):
    df = spark.range(0, 50_000, numPartitions=8).select(
        (F.col("id") % 100).alias("value")
    )
    with ordering.sorted_with_row_numbers(df, ["value"]) as numbered_df:
        rows_before = to_sorted_tuples(numbered_df)
        java_context = spark.sparkContext._jsc
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        assert (
            to_sorted_tuples(numbered_df)
            == rows_before
            == [(n + 1, n // 500) for n in range(50_000)]
        )


def test_range_partition_shuffles_once_and_is_balanced_and_stable_after_shuffle_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "_BLOCK_ROWS", 2_000)
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id"
    )
    block_window = Window.partitionBy("_block", "key").orderBy("id")
    partitioned_df = ordering.range_partition(df, ["key", "id"]).withColumn(
        "place", F.row_number().over(block_window)
    )
    rows_before = partitioned_df.collect()
    assert get_physical_plan(partitioned_df).count("Exchange") == 1
    block_ids = [row._block for row in sorted(rows_before)]
    assert (
        block_ids == sorted(block_ids)
        and 25 < len(set(block_ids)) < 35
        and max(Counter(block_ids).values()) < 4_000
    )

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert partitioned_df.collect() == rows_before


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_root = spark.conf.get(scratch.CHECKPOINT_DIR_KEY).removeprefix("file:")
    assert all(checkpoint_root in file for file in materialized_df.inputFiles())


def test_batch_tuning_respects_overrides_and_restores_config(spark):
    session = spark.newSession()
    override_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(override_key, "false")
    original_conf = session.conf.getAll
    with with_batch_tuning(session):
        assert (
            session.conf.get("spark.sql.parquet.outputTimestampType")
            == "TIMESTAMP_MICROS"
        )
        assert session.conf.get(override_key) == "false"
    assert session.conf.getAll == original_conf


def test_task_count_uses_shuffle_partitions_or_default_parallelism(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 37)
    assert get_task_count(session) == 37
    session.conf.unset("spark.sql.shuffle.partitions")
    assert get_task_count(session) == spark.sparkContext.defaultParallelism


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
