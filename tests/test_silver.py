"""Tests for loading and writing the Bronze files that feed Silver."""

from datetime import date

import pytest

from sensorlake.operators.readings import transform_to_silver
from sensorlake.sources.archive import unpack_files
from sensorlake.sources.bronze import read_bronze, write_bronze
from sensorlake.sources.silver import read_silver, read_staging
from tests.rows import (
    bronze,
    get_file_mtimes,
    create_df,
    make_bronze_row,
    to_sorted_tuples,
)

FIRST_BATCH = [
    make_bronze_row("2024-01-01T23:00:00-03:00"),
    make_bronze_row("2024-01-01"),
    make_bronze_row("2024-01-01"),
]


def test_special_file_names_are_preserved_as_batch_ids(spark, tmp_path):
    names = ["_u", ".d", "m_12:00", "100%3A", "%00x", ""]
    paths = [
        *(f"c/{name}.json" for name in names),
        "_c/in.json",
        ".a:b/deep.json",
        "c/_x.json.tmp",
    ]
    archive = [(path, '[{"location_id":1}]') for path in paths]
    unpack_files(
        create_df(spark, "file_path string, content string", archive), str(tmp_path)
    )
    batch_ids = to_sorted_tuples(read_bronze(spark, str(tmp_path)), "batch_id")
    assert sorted(batch_id for (batch_id,) in batch_ids) == sorted(
        [*names, "in", "deep"]
    )


def test_redelivery_writes_only_missing_batches(spark, tmp_path):
    rows = [
        make_bronze_row("2024-01-01", batch_id=batch_id)
        for batch_id in ("a:1", None, "b")
    ]
    write_bronze(bronze(spark, *rows[:2]), str(tmp_path), "one")
    mtimes_before = get_file_mtimes(tmp_path)
    write_bronze(bronze(spark, *rows), str(tmp_path), "one")
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert read_bronze(spark, str(tmp_path)).count() == 3
