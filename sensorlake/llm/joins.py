"""Helpers for joining corpus-level results back to their source rows.

Results are materialized first, which truncates their lineage and allows their size to be estimated.
Small tables use a broadcast join and large ones use a shuffle join. Both give the same output.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from sensorlake.operators.joins import salted_join
from sensorlake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 32
_ROWS_PER_SLICE = 1_000_000


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of the text. Unlike ``doc_id`` alone, it is null-safe."""
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.struct("doc_id", text_hash.alias("text_hash")).alias("document")


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key. Skewed keys are spread across tasks."""
    table = materialize(table, "lookup")
    if _is_small(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, F.spark_partition_id(), _ROWS_PER_SLICE, how)


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``results``, which must have one row per ``document`` key.

    Duplicate texts with different ids have different keys, so they do not skew the join. Columns in
    ``results`` replace input columns of the same name.
    """
    key_col = temp_column_name()
    results = materialize(results.withColumnRenamed("document", key_col), "findings")
    if _is_small(results):
        results = F.broadcast(results)
    return (
        docs.drop(*results.columns)
        .join(results, document_key() == F.col(key_col), how)
        .drop(key_col)
    )


def temp_column_name() -> str:
    """Generate a random column name that will not collide with input columns."""
    return f"_{uuid4().hex[:12]}"


def _is_small(table: DataFrame) -> bool:
    row_bytes = sum(
        (_estimate_bytes(F.col(f.name), f.dataType) for f in table.schema),
        F.lit(_ROW_OVERHEAD_BYTES),
    )
    return (table.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of ``value`` in a hash table."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value, F.lit(16), lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return F.coalesce(array_bytes, F.lit(8))
    return (
        16 + F.coalesce(F.octet_length(value), F.lit(0))
        if isinstance(kind, StringType)
        else F.lit(8)
    )
