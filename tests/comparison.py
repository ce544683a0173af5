"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM '{files}'")
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and sort, by non-float columns first so that rounding does not reorder rows."""
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_cols = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_cols])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance; NaN differs from null."""
    actual_table, expected_table = (
        _normalize_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        actual_col = actual_table[name]
        expected_col = expected_table[name]
        matches = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if pa.types.is_floating(actual_col.type):
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~matches)[:3]
        actual_rows, expected_rows = (
            table.take(mismatches).to_pylist()
            for table in (actual_table, expected_table)
        )
        assert matches.all(), f"{name}: {actual_rows} != {expected_rows}"


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``actual`` equals the result of running ``sql`` in DuckDB on the same tables."""
    with connect(tables_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())
