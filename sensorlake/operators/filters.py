"""Helpers for filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines projected expressions into the filter, which would parse the same
    text again for every reference. Wrapping the columns in a generator blocks the pushdown.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(computed)))
