"""Named queries over a folder of exported tables.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that run a job use a
scratch lake and return the job's output, so the source tables are never modified.
Each query module has a ``*_sql`` counterpart with equivalent DuckDB SQL for the tests.
"""

from datetime import UTC, datetime

# Export time of the tables. Queries use it as the current time by default.
EXPORTED_AT = datetime(2024, 3, 7, tzinfo=UTC)
