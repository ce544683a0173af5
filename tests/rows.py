"""Helpers for building small test inputs and collecting results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake import schemas

NAN, INF = math.nan, math.inf


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from rows in the format :func:`create_arrow_table` accepts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps. NaN becomes "NaN" so it compares equal."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    normalized = [
        tuple("NaN" if value != value else value for value in row) for row in records
    ]
    return sorted(
        normalized,
        key=lambda row: [(value is None, value == "NaN", value) for value in row],
    )


def make_bronze_row(time: str, value: float | None = 10.0, **changes) -> dict:
    """Build a Bronze row, overriding the defaults with ``changes``."""
    row = {"location_id": 1, "sensor_id": 11, "batch_id": "b1"}
    return row | {"utc_timestamp": time, "measurement_value": value} | changes


def merged(time: datetime | None, value: float | None = 10.0, **changes) -> dict:
    """Build a Gold row whose ``last_updated`` defaults to its measurement time."""
    row = {"location_id": 1, "sensor_id": 11, "ingest_date": time and time.date()}
    row |= {"utc_timestamp": time, "last_updated": time or parse_utc("2024-01-01")}
    return row | {"measurement_value": value} | changes


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame with the Bronze schema."""
    return create_df(spark, schemas.BRONZE, list(rows))


def gold(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame with the Gold schema."""
    return create_df(spark, schemas.GOLD, list(rows))


def make_item(*omitted_keys: str, **changes) -> dict:
    """Build a valid synthetic response item, then apply ``changes`` and drop ``omitted_keys``."""
    fields = {
        "datetime": {
            "utc": "2024-01-02T01:00:00Z",
            "local": "2024-01-01T22:00:00-03:00",
        },
        "value": 12.5,
        "coordinates": {"latitude": -22.9, "longitude": -43.2},
        "sensorsId": 11,
        "locationsId": 1,
    }
    return {
        key: value
        for key, value in (fields | changes).items()
        if key not in omitted_keys
    }


def make_response_body(*items) -> str:
    """Build a JSON response body with ``items`` as its results."""
    return json.dumps({"meta": {}, "results": list(items)})


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each file under ``folder`` to its modification time in nanoseconds."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


@contextmanager
def inject_failure(
    module: ModuleType, step: str, calls_before: int = 0
) -> Iterator[None]:
    """Patch ``step`` to fail after ``calls_before`` calls, and assert that the ``with`` block raises."""
    original = getattr(module, step)
    call_counter = count()

    def call_or_fail(*args):
        if next(call_counter) == calls_before:
            raise InterruptedError
        return original(*args)

    with patch.object(module, step, call_or_fail), pytest.raises(InterruptedError):
        yield
