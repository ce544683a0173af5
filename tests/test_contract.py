"""Tests for the data contract, using synthetic items and response bodies that are mostly invalid by design."""

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.contract import (
    Field,
    check_contract,
    unnest_results,
    validate_contract,
)
from sensorlake.operators.readings import flatten_readings
from sensorlake.queries import jobs, steps
from sensorlake.reports.intake import item_validation_results
from sensorlake.sources.bronze import parse_file_records
from tests.rows import (
    INF,
    NAN,
    parse_utc,
    make_response_body,
    create_df,
    make_item,
    to_sorted_tuples,
)

FLATTENED_ITEM = {
    "location_id": 1,
    "sensor_id": 11,
    "measurement_value": 12.5,
    "utc_timestamp": "2024-01-02T01:00:00Z",
    "latitude": -22.9,
    "longitude": -43.2,
}
NULL_COORDINATES = {"latitude": None, "longitude": None}

# Case name -> (valid item, expected overrides to FLATTENED_ITEM).
ACCEPTED_CASES = {
    "plain": (make_item(), {}),
    "no coordinates": (make_item("coordinates"), NULL_COORDINATES),
    "null coordinates": (make_item(coordinates=None), NULL_COORDINATES),
    "zero coordinates": (
        make_item(coordinates={"latitude": 0, "longitude": 0}),
        {"latitude": 0.0, "longitude": 0.0},
    ),
    "impossible latitude": (
        make_item(coordinates={"latitude": 123, "longitude": "-43.2"}),
        {"latitude": 123.0},
    ),
    "numbers as strings": (make_item(value="12.5", sensorsId="11"), {}),
    "exponent in a string": (make_item(value="1.25e1", sensorsId="1.1e1"), {}),
    "whole float id": (make_item(sensorsId=11.0), {}),
    "whole float id in a string": (make_item(sensorsId="11.0"), {}),
    "largest id": (make_item(sensorsId=2**63 - 1), {"sensor_id": 2**63 - 1}),
    "large id in a string": (
        make_item(sensorsId=f"{2**53 + 1}.0"),
        {"sensor_id": 2**53 + 1},
    ),
    "booleans": (
        make_item(value=True, sensorsId=False),
        {"measurement_value": 1.0, "sensor_id": 0},
    ),
    "extra key": (make_item(unit="µg/m³"), {}),
    "error code": (make_item(value=-999), {"measurement_value": -999.0}),
    "quoted NaN": (make_item(value="NaN"), {"measurement_value": "NaN"}),
    "bare NaN": (make_item(value=NAN), {"measurement_value": "NaN"}),
    "bare infinity": (make_item(value=INF), {"measurement_value": INF}),
    "junk time": (
        make_item(datetime={"utc": "17", "local": ""}),
        {"utc_timestamp": "17"},
    ),
}

# Case name -> (invalid item, expected rejection reasons).
REJECTED_CASES = {
    "no value": (make_item("value"), "value"),
    "null value": (make_item(value=None), "value"),
    "word as value": (make_item(value="abc"), "value"),
    "quoted boolean as value": (make_item(value="true"), "value"),
    "Java literal as value": (make_item(value="1d"), "value"),
    "decimal comma": (make_item(value="8,25"), "value"),
    "empty value": (make_item(value=""), "value"),
    "object as value": (make_item(value={"avg": 1}), "value"),
    "fraction as id": (make_item(sensorsId=11.5), "sensorsId"),
    "word as id": (make_item(sensorsId="abc"), "sensorsId"),
    "NaN as id": (make_item(sensorsId=NAN), "sensorsId"),
    "id beyond 64 bits": (make_item(sensorsId=2**63), "sensorsId"),
    "key in the wrong case": (make_item("sensorsId", sensorsid=11), "sensorsId"),
    "no station": (make_item("locationsId"), "locationsId"),
    "no local time": (make_item(datetime={"utc": "2024-01-02"}), "datetime"),
    "numeric time": (make_item(datetime={"utc": 1704157200, "local": "x"}), "datetime"),
    "string as datetime": (make_item(datetime="2024-01-02"), "datetime"),
    "empty coordinates": (make_item(coordinates={}), "coordinates"),
    "half coordinates": (
        make_item(coordinates={"latitude": 1, "longitude": None}),
        "coordinates",
    ),
    "scalar coordinates": (make_item(coordinates="x"), "coordinates"),
    "empty object": ({}, "datetime,value,sensorsId,locationsId"),
    "two faults": (
        make_item("locationsId", coordinates=[1, 2]),
        "coordinates,locationsId",
    ),
    "number": (5, "not_object"),
    "null": (None, "not_object"),
    "array": ([make_item()], "not_object"),
    "string that spells an item": (json.dumps(make_item()), "not_object"),
}
CASES = ACCEPTED_CASES | REJECTED_CASES


@pytest.fixture(scope="module")
def verdicts(spark):
    """Return validation results by case. All cases share one response to also verify item isolation."""
    response_df = create_df(
        spark,
        "body string",
        [(make_response_body(*(item for item, _ in CASES.values())),)],
    )
    checked_df = flatten_readings(check_contract(unnest_results(response_df)))
    return dict(
        zip(
            CASES,
            to_sorted_tuples(checked_df, "item_index", "reasons", *FLATTENED_ITEM),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", ACCEPTED_CASES)
def test_accepts_valid_item(verdicts, case):
    assert verdicts[case][1:] == (
        None,
        *(FLATTENED_ITEM | ACCEPTED_CASES[case][1]).values(),
    )


@pytest.mark.parametrize("case", REJECTED_CASES)
def test_rejects_invalid_item(verdicts, case):
    assert verdicts[case][1] == REJECTED_CASES[case][1]


def test_unnest_requires_valid_json_object_with_results_array(spark):
    expected_counts = {
        '{"results":[{"a":1},5,null,{"a":"z"}]}': 4,
        '\n {"results" : [\n{"a":NaN},\n{"a":2}]}\n': 2,
        '{"results":[{"a":1,"a":2},{"a":3}]}': 2,
        '{"results":[1]},{}] trailing': 0,
        '{"results":[1]},{"results":[2]}': 0,
        **dict.fromkeys(
            ['{"results":[]}', "{}", '{"results":null}', '{"Results":[1]}', ""], 0
        ),
        **dict.fromkeys(
            ['{"results":{"a":1}}', '[{"results":[1]}]', "{'results':[1]}", "oops"], 0
        ),
        **dict.fromkeys(
            ['{"results":[1]', '{"results":[1]}x', '{"results":[1]}]', None], 0
        ),
    }
    responses_df = create_df(
        spark, "text string, body string", [(body, body) for body in expected_counts]
    )
    actual_counts = dict(
        to_sorted_tuples(unnest_results(responses_df).groupBy("text").count())
    )
    assert actual_counts == {
        body: count for body, count in expected_counts.items() if count
    }


def test_duplicate_json_key_does_not_affect_other_items(spark):
    body = make_response_body(make_item(), "REPEATED", make_item(value=NAN)).replace(
        '"REPEATED"', '{"a":1,"a":2}'
    )
    responses_df = create_df(
        spark, schemas.RESPONSES, [(1, parse_utc("2024-01-02"), 1, 200, body)]
    )
    assert to_sorted_tuples(
        item_validation_results(responses_df), "item_index", "is_valid"
    ) == [
        (0, True),
        (1, False),
        (2, True),
    ]


def test_response_is_dropped_only_when_parser_limits_are_exceeded(spark):
    extras = [
        "9" * 1_000,
        "[" * 990 + "]" * 990,
        "9" * 1_001,
        "[" * 1_001 + "]" * 1_001,
    ]
    bodies = [
        (n, make_response_body(make_item(), make_item(extra="?")).replace('"?"', extra))
        for n, extra in enumerate(extras)
    ]
    valid_df = validate_contract(
        unnest_results(create_df(spark, "n int, body string", bodies))
    )
    assert to_sorted_tuples(valid_df, "n") == [(0,), (0,), (1,), (1,)]


def test_bronze_parser_rejects_invalid_structure_but_tolerates_invalid_fields(spark):
    contents = [
        '[{"location_id": "x", "sensor_id": 1}]',
        '[null, {"sensor_id": 2}]',
        '[5, {"sensor_id": 3}]',
    ]
    files_df = create_df(spark, "content string", [(content,) for content in contents])
    assert to_sorted_tuples(
        files_df.select(F.inline(parse_file_records())), "sensor_id", "location_id"
    ) == [(1, None), (2, None), (None, None)]


def test_validation_supports_custom_contract(spark):
    contract = [
        Field("stop id", "integer", column="stop"),
        Field("note", "string", optional=True),
    ]
    items = [
        {"stop id": "7"},
        {"stop id": 8, "note": "x"},
        {"stop id": 9, "note": 1},
        {},
    ]
    responses_df = create_df(spark, "body string", [(make_response_body(*items),)])
    valid_df = validate_contract(unnest_results(responses_df), contract)
    assert to_sorted_tuples(valid_df, "stop", "note") == [(7, None), (8, "x")]


def test_validation_extracts_each_scalar_field_once(spark, capsys):
    items_df = spark.range(1).select(
        F.parse_json(F.col("id").cast("string")).alias("item")
    )
    validate_contract(items_df).explain("formatted")
    plan = capsys.readouterr().out
    keys = [
        "utc",
        "local",
        "value",
        "latitude",
        "longitude",
        "sensorsId",
        "locationsId",
    ]
    assert {key: plan.count(f'["{key}"]') for key in keys} == dict.fromkeys(keys, 1)


def test_numeric_literals_parse_to_nearest_double(spark):
    literals = [
        "0.1",
        "-0.50",
        "100",
        "100.000",
        "1e-7",
        "5e-324",
        "1.7976931348623157E308",
        "0.30000000000000004",
    ]
    literals += [
        str(2**53 + 1),
        str(-(2**63)),
        str(2**63),
        "9" * 38,
        "9" * 39,
        "0." + "0" * 36 + "17",
        "12345678.123456789",
    ]
    items_json = ",".join(
        json.dumps(make_item(value="?")).replace('"?"', literal) for literal in literals
    )
    valid_df = validate_contract(
        unnest_results(
            create_df(spark, "body string", [(f'{{"results":[{items_json}]}}',)])
        )
    )
    assert dict(valid_df.select("item_index", "value").collect()) == dict(
        enumerate(map(float, literals))
    )


def number(value) -> Decimal | None:
    """Parse a number in plain Python using the contract's rules, returning None if it is not numeric."""
    if isinstance(value, str):
        numeric_match = re.fullmatch(
            r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)", value
        )
        return Decimal(value) if numeric_match else None
    return Decimal(value) if isinstance(value, (int, float)) else None


def reference_rejection_reasons(item) -> str:
    """Return an item's comma-separated rejection reasons, computed in plain Python as a reference."""
    if not isinstance(item, dict):
        return "not_object"

    def get_nested_values(key: str, *field_names: str) -> list:
        nested = item.get(key)
        return [
            nested.get(name) if isinstance(nested, dict) else None
            for name in field_names
        ]

    def is_valid_id(key: str) -> bool:
        parsed = number(item.get(key))
        return (
            parsed is not None
            and parsed.is_finite()
            and -(2**63) <= int(parsed) == parsed < 2**63
        )

    coordinates = map(number, get_nested_values("coordinates", "latitude", "longitude"))
    checks = {
        "datetime": all(
            isinstance(timestamp, str)
            for timestamp in get_nested_values("datetime", "utc", "local")
        ),
        "value": number(item.get("value")) is not None,
        "coordinates": item.get("coordinates") is None or None not in coordinates,
        "sensorsId": is_valid_id("sensorsId"),
        "locationsId": is_valid_id("locationsId"),
    }
    return ",".join(key for key, passed in checks.items() if not passed)


def load_recorded_items(tables_dir: str) -> dict[tuple[int, int], object]:
    """Load the items of successful recorded responses, parsing NaN and infinity as strings for comparison."""
    items = {}
    for response in pq.read_table(
        f"{tables_dir}/station_responses.parquet"
    ).to_pylist():
        try:
            results = json.loads(response["body"], parse_constant=str)["results"]
        except (ValueError, TypeError, KeyError):
            continue
        if (response["http_status"] or 400) < 400 and isinstance(results, list):
            items |= {
                (response["response_id"], index): item
                for index, item in enumerate(results)
            }
    return items


@pytest.mark.parametrize("tables", ["exported", "awkward"])
def test_items_and_quarantine_match_python_reference(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    items = load_recorded_items(tables_dir)
    unnested = to_sorted_tuples(steps.unnest_results(spark, tables_dir))
    assert {
        (response_id, index): json.loads(item_json)
        for response_id, index, item_json in unnested
    } == items

    quarantined = to_sorted_tuples(jobs.quarantine_rejected_items(spark, tables_dir))
    expected = {
        key: (reference_rejection_reasons(item), item)
        for key, item in items.items()
        if reference_rejection_reasons(item)
    }
    assert {
        (response_id, index): (reasons, json.loads(item_json))
        for response_id, index, _, reasons, item_json in quarantined
    } == expected
    assert len(quarantined) + steps.validate_contract(spark, tables_dir).count() == len(
        items
    )


def test_items_are_validated_independently(spark):
    valid_json = json.dumps(make_item())
    validity_by_item = {
        valid_json: True,
        valid_json[:-1] + ',"note":1,"note":2}': True,
        valid_json[:-1] + ',"value":"last one counts"}': False,
        json.dumps(valid_json): False,
        json.dumps(make_item(datetime={"utc": NAN, "local": "x"})): False,
        "null": False,
        '[{"a":1,"a":2}]': False,
    }
    pairs = [
        (first, second) for first in validity_by_item for second in validity_by_item
    ]
    rows = [
        (n, parse_utc("2024-01-02"), 1, 200, f'{{"results":[{a},{b}]}}')
        for n, (a, b) in enumerate(pairs)
    ]
    results_df = item_validation_results(create_df(spark, schemas.RESPONSES, rows))
    expected = [
        (n, index, validity_by_item[item_json])
        for n, pair in enumerate(pairs)
        for index, item_json in enumerate(pair)
    ]
    assert (
        sorted(to_sorted_tuples(results_df, "response_id", "item_index", "is_valid"))
        == expected
    )
