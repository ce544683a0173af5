"""Strict parsing of complete JSON documents.

Unquoted ``NaN`` is accepted because collectors emit it. Any other input that is not exactly one JSON
value parses to null. So do documents that exceed the limits of Spark's parser: numbers with more than
1,000 digits, or about 1,000 levels of nesting.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
# Sentinel key, randomized so that it cannot collide with document content.
_END_MARKER = f"end_{uuid4().hex}"
# Sentinel value, also randomized. It is numeric so that it can be matched without an expensive cast.
_END_MARKER_NUMBER = str(uuid4().int >> 65)


def _parse_json_strict(
    json_col: str, ddl: str, sentinel: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse ``json_col`` as ``ddl``. ``sentinel`` is a JSON value of that type matching ``is_sentinel``.

    ``from_json`` ignores trailing text and wraps a single object in an array. In
    ``[document, sentinel]``, the sentinel is the second element only if the document is one complete value.
    """
    wrapped = F.concat(F.lit("["), json_col, F.lit(f",{sentinel}]"))
    parsed = F.from_json(wrapped, f"array<{ddl}>", _JSON_OPTIONS)

    def get_value_if_complete(pair: Column) -> Column:
        return F.when(is_sentinel(F.get(pair, 1)), F.get(pair, 0))

    return F.get(F.transform(F.array(parsed), get_value_if_complete), 0)


def parse_record_array(json_col: str, record_schema: StructType) -> Column:
    """Parse a JSON array of objects into an array of structs.

    Fields of the wrong type become null, as do all fields of a ``null`` element. Any other
    non-object element makes the document malformed.
    """
    ddl = f"array<struct<{record_schema.toDDL()}, {_END_MARKER} boolean>>"
    records = _parse_json_strict(
        json_col, ddl, f'[{{"{_END_MARKER}":true}}]', lambda x: F.get(x, 0)[_END_MARKER]
    )
    return F.transform(records, lambda record: record.dropFields(_END_MARKER))


def parse_member_array(spark: SparkSession, json_col: str, key: str) -> Column:
    """Parse the array under ``key`` in a JSON object into an array of variants.

    If an object has duplicate keys, the last value is used. Spark supports this only through a session
    config, which this function enables. Without it, one such element would make the whole document null.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ddl = f"struct<{key} array<variant>, {_END_MARKER} boolean>"
    return _parse_json_strict(
        json_col, ddl, f'{{"{_END_MARKER}":true}}', lambda x: x[_END_MARKER]
    )[key]


def parse_json_value(json_col: str) -> Column:
    """Parse a single JSON value of any type into a variant."""
    return _parse_json_strict(
        json_col,
        "variant",
        _END_MARKER_NUMBER,
        lambda x: F.to_json(x) == _END_MARKER_NUMBER,
    )


def is_json_null(variant: Column) -> Column:
    """Return whether a variant is SQL null or JSON ``null``."""
    return variant.isNull() | F.is_variant_null(variant)


def object_entries(variant: Column) -> Column:
    """Return the ``(key, value)`` entries of a variant, or null if it is not an object."""
    return F.map_entries(variant.try_cast("map<string,variant>"))
