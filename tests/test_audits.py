"""Tests for the ingestion audits, using inputs with injected defects."""

from datetime import timedelta

from sensorlake import schemas
from sensorlake.reports import intake
from sensorlake.sources.bronze import read_landing_files, write_bronze
from tests.rows import (
    parse_utc,
    make_response_body,
    bronze,
    create_df,
    gold,
    make_item,
    make_bronze_row,
    merged,
    to_sorted_tuples,
)

NOON = parse_utc("2024-03-01 12:00")


def test_landing_file_audit_covers_only_uploads(spark, tmp_path):
    # The records and file defects are synthetic.
    records = '[{"utc_timestamp": "2024-01-01"}, {"utc_timestamp": "soon"}, {}]'
    files = {
        "a.json": records,
        "b.json": "[]",
        "c.json": records[:-1],
        "d.json.tmp": records,
    }
    write_bronze(bronze(spark, make_bronze_row("2024-01-01")), str(tmp_path))
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    audit = intake.file_audit(read_landing_files(spark.read, str(tmp_path)))
    assert [row[1:] for row in to_sorted_tuples(audit.drop("content_bytes"))] == [
        ("loaded", 3, 2),
        ("empty", 0, 0),
        ("malformed", 0, 0),
        ("unfinished", 0, 0),
    ]


def test_polling_yield_does_not_count_duplicate_only_runs_as_useful(spark):
    duplicate_with_offset = make_item(
        datetime={"utc": "2024-01-01T22:00:00-03:00", "local": "x"}
    )
    bodies = [
        make_response_body(make_item()),
        make_response_body(duplicate_with_offset),
        make_response_body(make_item(), make_item(sensorsId=12)),
        make_response_body(make_item("value")),
    ]
    rows = [
        (n, NOON + timedelta(hours=n), 1, 200, body) for n, body in enumerate(bodies)
    ]
    responses = create_df(
        spark,
        schemas.RESPONSES,
        [*rows, (9, NOON, 2, 500, make_response_body(make_item()))],
    )
    assert to_sorted_tuples(intake.polling_yield(responses)) == [
        (1, 4, 2, 4, 2, parse_utc("2024-01-02 01:00")),
        (2, 1, 0, 0, 0, None),
    ]
