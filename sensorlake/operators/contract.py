"""The data contract: which source items are accepted, and the types they are cast to.

A contract is declarative and compiles to Spark expressions over JSON variants. It validates
structure and types only. Extra keys, value ranges and time formats never cause a rejection.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.documents import parse_member_array
from sensorlake.operators.filters import with_columns_no_pushdown

NOT_OBJECT = "not_object"

# Spark's built-in cast would also accept Java literals such as "4d" and "0x1p3".
_NUMBER_PATTERN = r"(?i)\A\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*\z"


@dataclass(frozen=True)
class Field:
    """One key of an item. ``kind`` is a scalar type, or the fields of a nested object.

    * ``"string"`` accepts JSON strings only.
    * ``"number"`` accepts numbers, NaN, booleans and numeric strings.
    * ``"integer"`` accepts the ``"number"`` values that are integral and fit in 64 bits.

    An ``optional`` key may be missing or null. ``column`` renames it in the typed output. If the
    key is missing, the first of its ``aliases`` that is present is used, even if its value is null.
    """

    key: str
    kind: Literal["string", "number", "integer"] | tuple["Field", ...]
    optional: bool = False
    column: str | None = None
    aliases: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The field's name in the typed output."""
        return self.column or self.key


Contract = Sequence[Field]

# The schema of one reading, using the source's key names.
READING_CONTRACT = (
    Field("datetime", (Field("utc", "string"), Field("local", "string"))),
    Field("value", "number"),
    Field(
        "coordinates",
        (Field("latitude", "number"), Field("longitude", "number")),
        optional=True,
    ),
    Field("sensorsId", "integer", column="sensors_id"),
    Field("locationsId", "integer", column="locations_id"),
)


def with_aliases(
    renames: Mapping[str, Sequence[str]], contract: Contract = READING_CONTRACT
) -> Contract:
    """Return ``contract`` with the aliases in ``renames`` added to its top-level fields."""
    if unknown_keys := renames.keys() - {field.key for field in contract}:
        raise ValueError(f"the contract has no key {min(unknown_keys)!r}")
    return tuple(
        replace(field, aliases=(*field.aliases, *renames.get(field.key, ())))
        for field in contract
    )


def is_successful_response() -> Column:
    """Return whether the HTTP status is below 400. A timeout has no status and counts as a failure."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def parse_results(responses: DataFrame) -> Column:
    """Parse the items in a response's ``body``; null unless it is an object with a results array."""
    return parse_member_array(responses.sparkSession, "body", "results")


def unnest_results(responses: DataFrame) -> DataFrame:
    """Explode responses to one row per item, replacing ``body`` with ``item_index`` and the variant ``item``."""
    items = F.posexplode(parse_results(responses)).alias("item_index", "item")
    return responses.select("*", items).drop("body")


def extract_response_items(responses: DataFrame) -> DataFrame:
    """Return the items of successful responses. Error bodies are ignored, even if well-formed."""
    return unnest_results(responses.filter(is_successful_response()))


def coerce_types(items: DataFrame, contract: Contract = READING_CONTRACT) -> DataFrame:
    """Add each field of ``item`` as a typed column, null where it cannot be converted."""
    raw_cols = {
        f"_found_{index}": _extract_field(_Node(F.col("item")), field)
        for index, field in enumerate(contract)
    }
    typed_cols = {
        field.name: _coerce_field(F.col(name), field)
        for name, field in zip(raw_cols, contract)
    }
    return with_columns_no_pushdown(items.withColumns(raw_cols), **typed_cols).drop(
        *raw_cols
    )


def check_contract(
    items: DataFrame, contract: Contract = READING_CONTRACT
) -> DataFrame:
    """Add the typed fields, ``is_valid``, and the failing keys of invalid items as ``reasons``."""
    item = F.col("item")
    field_checks = {
        field.key: _is_field_valid(_Node(item), F.col(field.name), field)
        for field in contract
    }
    is_valid = reduce(and_, field_checks.values())
    failed_keys = F.concat_ws(
        ",", *(F.when(~passed, key) for key, passed in field_checks.items())
    )
    reasons = F.when(F.to_json(item).startswith("{"), failed_keys).otherwise(NOT_OBJECT)
    return coerce_types(items, contract).withColumns(
        {"is_valid": is_valid, "reasons": F.when(~is_valid, reasons)}
    )


def validate_contract(
    items: DataFrame, contract: Contract = READING_CONTRACT
) -> DataFrame:
    """Keep the valid items, with typed fields in place of the JSON."""
    return (
        check_contract(items, contract)
        .filter("is_valid")
        .drop("item", "is_valid", "reasons")
    )


def find_rename_candidates(
    rejected: DataFrame, contract: Contract = READING_CONTRACT
) -> DataFrame:
    """Return a row per item and ``other_key`` that makes it valid when renamed to a missing ``contract_key``.

    ``rejected`` must have ``item`` and ``reasons`` columns. Keys already in the contract are never candidates.
    """
    contract_keys = [field.key for field in contract]
    missing_key = F.col("contract_key")
    single_failures = rejected.filter(
        F.col("reasons").isin(contract_keys)
    ).withColumnRenamed("reasons", "contract_key")
    parsed = with_columns_no_pushdown(
        single_failures, _members=F.col("item").try_cast("map<string,variant>")
    ).drop("item")
    known_fields = F.map_filter("_members", lambda key, _: key.isin(contract_keys))
    extra_fields = F.map_filter("_members", lambda key, _: ~key.isin(contract_keys))
    candidates = (
        parsed.filter(~F.array_contains(F.map_keys("_members"), missing_key))
        .withColumn("_known", known_fields)
        .select("*", F.explode(extra_fields).alias("other_key", "_offered"))
        .drop("_members")
    )
    renamed_item = F.to_variant_object(
        F.map_concat("_known", F.create_map(missing_key, "_offered"))
    )
    return validate_contract(
        with_columns_no_pushdown(candidates, item=renamed_item).drop(
            "_known", "_offered"
        ),
        contract,
    )


def typed_row_is_valid(contract: Contract = READING_CONTRACT) -> Column:
    """Return whether an already typed row satisfies the contract. Only null checks are needed."""

    def has_required_values(value: Column, field: Field) -> Column:
        is_populated = value.isNotNull()
        if not isinstance(field.kind, str):
            is_populated = reduce(
                and_,
                (has_required_values(value[m.name], m) for m in field.kind),
                is_populated,
            )
        return value.isNull() | is_populated if field.optional else is_populated

    return reduce(
        and_, (has_required_values(F.col(field.name), field) for field in contract)
    )


@dataclass(frozen=True)
class _Node:
    """A location in a variant, stored as a path because extracting intermediate objects would copy them."""

    root: Column
    path: str = "$"

    def read(self, data_type: str) -> Column:
        return F.try_variant_get(self.root, self.path, data_type)

    def child(self, field: Field) -> "_Node":
        candidates = [
            _Node(self.root, f'{self.path}["{key}"]')
            for key in (field.key, *field.aliases)
        ]
        return (
            _Node(F.coalesce(*(candidate.read("variant") for candidate in candidates)))
            if field.aliases
            else candidates[0]
        )

    def is_given(self) -> Column:
        """Return whether the value is present and not null. Objects are checked first to avoid serializing them."""
        return self.read("struct<>").isNotNull() | self.read("string").isNotNull()


def _is_field_valid(parent: _Node, typed_value: Column, field: Field) -> Column:
    node = parent.child(field)
    if isinstance(field.kind, str):
        is_valid = typed_value.isNotNull()
    else:
        is_valid = reduce(
            and_, (_is_field_valid(node, typed_value[m.name], m) for m in field.kind)
        )
    return is_valid | ~node.is_given() if field.optional else is_valid


def _extract_field(parent: _Node, field: Field) -> Column:
    """Extract the field in its output structure, leaving scalars as variants so each is looked up only once."""
    node = parent.child(field)
    if isinstance(field.kind, str):
        return node.read("variant")
    members = (_extract_field(node, member).alias(member.name) for member in field.kind)
    return F.when(node.is_given(), F.struct(*members))


def _coerce_field(raw_value: Column, field: Field) -> Column:
    if isinstance(field.kind, str):
        return _SCALAR_CONVERTERS[field.kind](raw_value)
    members = (
        _coerce_field(raw_value[member.name], member).alias(member.name)
        for member in field.kind
    )
    return F.when(raw_value.isNotNull(), F.struct(*members))


def _coerce_string(node: Column) -> Column:
    return F.when(F.schema_of_variant(node) == "STRING", node.cast("string"))


def _coerce_number(node: Column) -> Column:
    # Spark rebuilds a variant cast for every value, so parsing a number from its JSON text is faster.
    variant_type = F.substring_index(F.schema_of_variant(node), "(", 1)
    is_castable = (variant_type != "STRING") | node.cast("string").rlike(
        _NUMBER_PATTERN
    )
    return F.when(
        variant_type.isin("BIGINT", "DECIMAL"), F.to_json(node).cast("double")
    ).when(is_castable, node.try_cast("double"))


def _coerce_integer(node: Column) -> Column:
    # A direct cast would truncate 11.5 to 11, and a double would lose precision on large ids.
    variant_type = F.schema_of_variant(node)
    text = node.cast("string")
    decimal_value = text.try_cast("decimal(38,18)")
    return (
        F.when(variant_type == "BIGINT", F.to_json(node).cast("bigint"))
        .when(variant_type == "BOOLEAN", node.try_cast("bigint"))
        .when(
            text.rlike(_NUMBER_PATTERN) & (decimal_value == F.floor(decimal_value)),
            decimal_value.try_cast("bigint"),
        )
    )


_SCALAR_CONVERTERS = {
    "string": _coerce_string,
    "number": _coerce_number,
    "integer": _coerce_integer,
}
