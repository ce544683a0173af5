"""End-to-end CLI tests, from source extraction to the dashboard."""

import pytest

from sensorlake import cli, schemas
from sensorlake.sources.gold import read_gold
from sensorlake.sources.silver import read_silver
from sensorlake.streaming.dashboard import read_kpis, read_latest_readings
from tests.rows import (
    parse_utc,
    make_response_body,
    create_df,
    make_item,
    to_sorted_tuples,
)


@pytest.fixture
def run(spark):
    return lambda line: cli.main(line.split(" "))


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("silver --landing in", "--silver"),
        ("silver --landing in --silver ", "must not be empty"),
        (
            "extract --stations s --url u --landing l --header Key=UNSET_VARIABLE",
            "UNSET_VARIABLE",
        ),
        ("query --name nothing --tables t --output o", "invalid choice"),
    ],
)
def test_missing_or_invalid_argument_exits_with_error(run, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code != 0
    assert complaint in capsys.readouterr().err


def test_pipeline_runs_from_source_to_dashboard(spark, run, exported, tmp_path):
    (tmp_path / "101.json").write_text(
        make_response_body(
            make_item(), make_item(value=7, sensorsId=12), make_item("value")
        )
    )
    url = f"{tmp_path.as_uri()}/{{location_id}}.json"
    run_time_arg = "--run-time 2024-03-07T00:00:00Z"
    bronze, silver, gold = (tmp_path / layer for layer in ("bronze", "silver", "gold"))
    search_args = "--latitude -22.9066 --longitude -43.173 --station-limit 1"

    run(
        f"extract --stations {exported}/stations.parquet --url {url} --landing {bronze} {search_args}"
    )
    run(f"silver --landing {bronze} --silver {silver}")
    run(f"gold --silver {silver} --gold {gold} {run_time_arg}")
    run(f"load --root {tmp_path}")
    run(f"dashboard --gold {gold} --output {tmp_path}/page")
    run(f"stream-kpis --gold {gold} --output {tmp_path}/live")

    assert (
        to_sorted_tuples(read_gold(spark, str(gold)), "last_updated")
        == [(parse_utc("2024-03-07"),)] * 2
    )
    kpis = spark.read.parquet(f"{tmp_path}/page/headline_figures")
    assert to_sorted_tuples(kpis) == [(2, 2, 9.75, "9.75 µg/m³")]
    assert to_sorted_tuples(read_kpis(spark, f"{tmp_path}/live")) == [
        (2, 2, 9.75, parse_utc("2024-01-02 01:00"))
    ]


def test_streaming_pipeline_loads_responses_and_uploads_into_gold(spark, run, tmp_path):
    responses_dir = tmp_path / "inbox"
    landing = tmp_path / "bronze"

    def run_downstream_jobs():
        for layer in ("silver", "gold"):
            sink_args = (
                f"--{layer} {tmp_path}/{layer} --checkpoint {tmp_path}/{layer}-progress"
            )
            run(f"stream-{layer} --landing {landing} {sink_args}")
        run(f"stream-latest --landing {landing} --output {tmp_path}/live")

    run_downstream_jobs()
    response = 1, parse_utc("2024-03-02"), 1, 200, make_response_body(make_item())
    create_df(spark, schemas.RESPONSES, [response]).write.parquet(str(responses_dir))
    run(
        f"stream-bronze --responses {responses_dir} --landing {landing} --checkpoint {tmp_path}/progress"
    )
    upload = '[{"location_id": 1, "sensor_id": 12, "utc_timestamp": "2024-01-01"}]'
    (landing / "upload.json").write_text(upload)
    run_downstream_jobs()

    expected = [(11, "measurements_20240302_000000"), (12, "upload")]
    assert (
        to_sorted_tuples(
            read_silver(spark, f"{tmp_path}/silver"), "sensor_id", "batch_id"
        )
        == expected
    )
    assert (
        to_sorted_tuples(
            read_latest_readings(spark, f"{tmp_path}/live"), "sensor_id", "batch_id"
        )
        == expected
    )
    assert to_sorted_tuples(read_gold(spark, f"{tmp_path}/gold"), "sensor_id") == [
        (11,),
        (12,),
    ]


def test_named_query_writes_to_output_folder(spark, run, exported, tmp_path):
    run(f"query --name recent_readings --tables {exported} --output {tmp_path}/recent")
    assert spark.read.parquet(f"{tmp_path}/recent").count() == 100


def test_repair_jobs_replay_quarantined_items_and_withdraw_batches(
    spark, run, tmp_path
):
    drifted_item = make_item("sensorsId", sensorId=12)
    responses = [
        (
            1,
            parse_utc("2024-03-01"),
            1,
            200,
            make_response_body(make_item(value=1), drifted_item),
        ),
        (2, parse_utc("2024-03-02"), 1, 200, make_response_body(make_item())),
    ]
    create_df(spark, schemas.RESPONSES, responses).write.parquet(
        f"{tmp_path}/responses"
    )
    run(
        f"quarantine --responses {tmp_path}/responses --quarantine {tmp_path}/quarantine"
    )
    run(f"load-runs --responses {tmp_path}/responses --root {tmp_path}")
    run(f"suggest-renames --root {tmp_path} --output {tmp_path}/renames")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/renames"), "other_key", "items"
    ) == [("sensorId", 1)]
    run(f"replay --root {tmp_path} --rename sensorsId=sensorId,sensorsid")
    assert to_sorted_tuples(
        read_gold(spark, f"{tmp_path}/gold"), "sensor_id", "measurement_value"
    ) == [(11, 1), (12, 12.5)]
    run(
        f"preview-withdrawal --root {tmp_path} --batch measurements_20240301* --output {tmp_path}/preview"
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/preview"), "sensor_id", "action"
    ) == [(11, "replace"), (12, "delete")]
    run(f"withdraw --root {tmp_path} --batch measurements_20240301*")
    run(f"load-changes --root {tmp_path}")
    run(f"gold-bucketed --silver {tmp_path}/silver --gold {tmp_path}/gold --buckets 2")
    assert to_sorted_tuples(
        read_gold(spark, f"{tmp_path}/gold"), "sensor_id", "measurement_value"
    ) == [(11, 12.5)]
