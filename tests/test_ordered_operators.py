"""Test ranking, ordered scans, runs and sampling against plain Python on data with a skewed key."""

import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.operators import ordering
from sensorlake.operators.ranking import first_per_key, top_per_key
from sensorlake.operators.runs import find_constant_runs, merge_spans
from sensorlake.operators.sampling import sample_per_key
from tests.rows import create_df, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")

keys = st.sampled_from([1, 1, 1, 1, 2, 3])
keyed_values = st.lists(st.tuples(keys, st.integers(-9, 30)), min_size=60, max_size=200)


def table(spark, rows):
    return create_df(spark, "key bigint, value bigint", rows).repartition(5)


def group_values_by_key(rows):
    return {
        key: [row[1] for row in group]
        for key, group in groupby(sorted(rows), lambda r: r[0])
    }


@given(keyed_values)
def test_add_row_numbers(spark, rows):
    numbered_df = ordering.add_row_numbers(
        table(spark, rows), ["key"], [F.desc("value")]
    )
    expected = [
        (key, n, value)
        for key, values in group_values_by_key(rows).items()
        for n, value in enumerate(reversed(values), 1)
    ]
    assert to_sorted_tuples(numbered_df, "key", "seq_no", "value") == expected


@pytest.mark.parametrize("from_one_file", [False, True])
def test_sort_distributes_identical_rows_across_partitions(
    spark, tmp_path, from_one_file
):
    skewed_df = spark.range(0, 160_000, numPartitions=16).select(
        (F.col("id") < 0).alias("value")
    )
    if from_one_file:
        skewed_df.coalesce(1).write.parquet(str(tmp_path / "flood"))
        skewed_df = spark.read.parquet(str(tmp_path / "flood"))
    partition_sizes = (
        ordering.sort_with_skew_handling(skewed_df, ["value"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in to_sorted_tuples(partition_sizes)) <= 40_000


@given(keyed_values)
def test_running_totals(spark, rows):
    rows = list(set(rows))
    totals_df = ordering.add_running_totals(
        table(spark, rows), ["key"], "value", ["value"]
    )
    expected = [
        (key, value, running_total, sum(values))
        for key, values in group_values_by_key(rows).items()
        for value, running_total in zip(values, accumulate(values))
    ]
    assert to_sorted_tuples(totals_df) == expected


@given(keyed_values)
def test_exact_quantiles(spark, rows):
    quantiles_df = (
        ordering.compute_cumulative_counts(table(spark, rows), ["key"], "value")
        .groupBy("key")
        .agg(ordering.median("value").alias("median"), ordering.percentile("value", 95))
    )
    expected = [
        (key, statistics.median(values), values[-(-95 * len(values) // 100) - 1])
        for key, values in group_values_by_key(rows).items()
    ]
    assert to_sorted_tuples(quantiles_df) == expected


@pytest.mark.parametrize("beyond_group_limit", [False, True])
def test_top_per_key(spark, configure, beyond_group_limit):
    if beyond_group_limit:
        configure("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    rows = [(1, value % 7) for value in range(14)] + [(2, 5)]
    top_df = top_per_key(table(spark, rows), ["key"], ["value"], 3)
    assert to_sorted_tuples(top_df) == [(1, 0, 1), (1, 0, 2), (1, 1, 3), (2, 5, 1)]


def test_first_per_key_keeps_one_whole_row_even_with_nulls(spark):
    rows = [(1, 2, "x"), (1, 1, None), (None, 1, "y")]
    df = create_df(spark, "key int, rank int, note string", rows)
    first_df = first_per_key(df, ["key"], ["rank"], count_as="copies")
    assert to_sorted_tuples(first_df) == [(1, 1, None, 2), (None, 1, "y", 1)]


@given(
    st.lists(
        st.tuples(keys, st.integers(0, 2), st.sampled_from([1, 1, 2, 5, 60])),
        min_size=12,
    ),
    st.sampled_from([1, 4]),
)
def test_constant_runs_are_merged_across_blocks(spark, run_specs, min_length):
    values = [(key, value) for key, value, length in run_specs for _ in range(length)]
    rows = sorted((key, time, value) for time, (key, value) in enumerate(values))
    expected = []
    for _, series in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(series, lambda row: row[2])]
        for run, next_start in zip(
            runs, [*(next_run[0][1] for next_run in runs[1:]), None]
        ):
            if len(run) >= min_length:
                expected.append(
                    (run[0][0], run[0][1], run[-1][1], len(run), next_start)
                )
    series = create_df(spark, "key bigint, time bigint, value bigint", rows)
    runs_df = find_constant_runs(series, ["key"], "time", "value", min_length)
    assert (
        to_sorted_tuples(
            runs_df, "key", "run_start", "run_end", "instants", "next_start"
        )
        == expected
    )


def test_merge_spans_handles_nested_spans(spark):
    spans = [(1, 0, 20), (1, 2, 3), (1, 22, 22), (1, 22, 22), (1, 25, 26), (2, 21, 21)]
    merged_df = merge_spans(
        create_df(spark, "key int, start int, end int", spans),
        ["key"],
        max_gap=2,
        parts=F.count("*"),
    )
    assert to_sorted_tuples(merged_df) == [
        (1, 0, 22, 4),
        (1, 25, 26, 1),
        (2, 21, 21, 1),
    ]


def test_sampling_is_deterministic_and_keeps_all_rows_of_small_groups(spark):
    rows = [(1, value) for value in range(200)] + [(2, None), (2, None), (2, 7)]
    sample = to_sorted_tuples(sample_per_key(table(spark, rows), ["key"], 10))
    assert sample == to_sorted_tuples(
        sample_per_key(table(spark, rows[::-1]).coalesce(2), ["key"], 10)
    )
    assert sorted(n for key, _, n in sample if key == 1) == list(range(1, 11))
    assert len({value for key, value, _ in sample if key == 1}) == 10
    assert Counter(value for key, value, _ in sample if key == 2) == {None: 2, 7: 1}


def test_sampling_treats_duplicates_as_separate_rows(spark):
    rows = [(key, max(value, 29)) for key in range(400) for value in range(90)]
    sample_df = sample_per_key(table(spark, rows), ["key"], 15)
    duplicate_counts = [
        n
        for _, n in to_sorted_tuples(
            sample_df.groupBy("key").agg(F.count_if(F.col("value") == 29))
        )
    ]
    # Sampling 15 of 90 rows, 30 of them duplicates, yields a mean of 5 duplicates with a variance of 2.8.
    assert statistics.mean(duplicate_counts) == pytest.approx(5, abs=0.35)
    assert statistics.variance(duplicate_counts) == pytest.approx(2.8, abs=0.8)
