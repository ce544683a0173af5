"""Small synthetic test tables with many ties, nulls and boundary cases."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from sensorlake import schemas
from tests.rows import (
    INF,
    NAN,
    create_arrow_table,
    parse_utc,
    make_response_body,
    make_item,
)

SCHEMAS = {
    "stations": schemas.STATIONS,
    "sensors": schemas.SENSORS,
    "pollutants": schemas.POLLUTANTS,
    "search_areas": schemas.SEARCH_AREAS,
    "station_responses": schemas.RESPONSES,
    "source_readings": schemas.SOURCE_READINGS,
    "landing_files": schemas.LANDING_FILES,
    "bronze_readings": schemas.BRONZE,
    "gold_readings": schemas.GOLD,
    "transit_stops": schemas.TRANSIT_STOPS,
    "transit_counts": schemas.TRANSIT_COUNTS,
}

START, HOURS = parse_utc("2024-02-24"), 9 * 24
TOWN_CENTRES = [(-22.9068, -43.1729), (-17.0, 179.999), (89.995, 20.0), (0.0, 0.0)]
INVALID_POSITIONS = [(None, None), (NAN, 3.0), (95.0, 10.0), (10.0, None), (0.0, 181.0)]
EDGE_CASE_VALUES = [None, NAN, INF, -999.0, -0.5, 0.0, 400.0]
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
TIMESTAMP_OFFSETS = [timedelta(0)] * 5 + [MICROSECOND, -MICROSECOND, HOUR / 2]
MALFORMED_TIMESTAMPS = [
    "",
    "2024",
    "06:30:00",
    "2024-02-30",
    "2024-03-01T24:00:00Z",
    "2024-03-01\n",
    "soon",
]
EDGE_CASE_ITEMS = [
    *(None, 5, "text", [make_item()], {}, json.dumps(make_item())),
    *(
        make_item(value=value)
        for value in ("4d", "8,25", "", "1e3", "NaN", NAN, True, None, [1])
    ),
    *(
        make_item(sensorsId=value)
        for value in (11.0, 11.5, "11.0", "x", True, 2**63, 2**63 - 1, NAN)
    ),
    *(
        make_item(coordinates=value)
        for value in (None, {}, "x", [1, 2], {"latitude": 1})
    ),
    *(
        make_item(datetime=value)
        for value in ("2024-03-01", {"utc": 1, "local": "x"}, {"utc": "x"})
    ),
    make_item("locationsId", locationsid=1),
    make_item(**{"datetime.utc": "x", "Value": {"a": {"b": 1}}, "note": '"]} ✓'}),
]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "<html>",
    '{"results":null}',
    '{"results":{}}',
    make_response_body() + "x",
]


class _TableGenerator(random.Random):
    def position(self) -> tuple[float | None, float | None]:
        if self.random() < 0.1:
            return self.choice(INVALID_POSITIONS)
        latitude, longitude = self.choice(TOWN_CENTRES)
        if self.random() < 0.3:
            return latitude, longitude
        jittered_longitude = (longitude + self.uniform(-0.02, 0.02) + 180) % 360 - 180
        return min(latitude + self.uniform(-0.02, 0.02), 90.0), jittered_longitude

    def value(self) -> float | None:
        return (
            self.choice(EDGE_CASE_VALUES)
            if self.random() < 0.08
            else self.randrange(8, 48) / 2
        )

    def rarely_null(self, value):
        return None if self.random() < 0.02 else value

    def spelled(self, timestamp: datetime) -> str:
        if self.random() < 0.03:
            return self.choice(MALFORMED_TIMESTAMPS)
        naive = timestamp.replace(tzinfo=None)
        localized = timestamp.astimezone(
            timezone(timedelta(minutes=self.choice([-210, 0, 840])))
        )
        return self.choice(
            [f"{naive.isoformat()}Z", naive.isoformat(" "), localized.isoformat()]
        )

    def reading(self, sensors: list[tuple]) -> tuple[int, int, datetime]:
        sensor_id, station_id, _ = self.choice(sensors)
        hours = self.randrange(HOURS - 110, HOURS + 10) // 12 * 12
        return (
            station_id,
            sensor_id,
            START + hours * HOUR + self.choice(TIMESTAMP_OFFSETS),
        )


def generate_edge_case_rows(seed: int = 1) -> dict[str, list]:
    """Generate the rows for every table, keyed by table name."""
    rng = _TableGenerator(seed)
    offsets = [None, -210, 0, 0, 765]
    grades = [True, False, False, None]
    stations = [
        (2**33 + n, rng.rarely_null(f" Estação {n % 9} "), *rng.position())
        + (rng.choice(offsets), rng.choice(grades))
        for n in range(36)
    ]
    pollutant_codes = ["pm25"] * 6 + ["no2", "nh3", "PM25", "co", None]
    sensors = [
        (100 + n, 2**33 + rng.randrange(38), rng.choice(pollutant_codes))
        for n in range(48)
    ]
    active_sensors = [*sensors[3:], (999, 2**33, None), (103, 2**33 + 1, None)]
    batches = [
        f"measurements_2024030{day}_{hour}0000"
        for day in range(1, 7)
        for hour in (10, 20)
    ]

    bronze_rows, source_rows = [], []
    for _ in range(1_500):
        station_id, sensor_id, event_time = rng.reading(active_sensors[:12])
        position = rng.position()
        bronze_rows.append(
            (
                station_id,
                sensor_id,
                rng.value(),
                rng.spelled(event_time),
                *position,
                rng.choice(batches),
            )
        )
        times = {
            "utc": rng.rarely_null(rng.spelled(event_time)),
            "local": rng.rarely_null("x"),
        }
        fields = (
            station_id,
            sensor_id,
            times,
            rng.value(),
            dict(zip(schemas.POSITION_COLUMNS, position)),
        )
        source_rows.append(tuple(map(rng.rarely_null, fields)))

    return {
        "stations": stations,
        "sensors": sensors,
        "pollutants": [
            ("pm25", "µg/m³", 14.1),
            ("no2", "µg/m³", 13.1),
            ("nh3", "µg/m³", None),
        ],
        "search_areas": [
            (n, None, *position, radius)
            for n, position in enumerate(
                [*TOWN_CENTRES, (90.0, 0.0), (-17.0, -180.0), (95.0, 0.0)], 1
            )
            for n, radius in zip(
                range(10 * n, 10 * n + 4), (0, 1_500, 25_000, 9_000_000)
            )
        ],
        "station_responses": _generate_response_rows(rng, stations, active_sensors),
        "source_readings": source_rows,
        "landing_files": _generate_landing_file_rows(rng, bronze_rows),
        "bronze_readings": bronze_rows,
        "gold_readings": _generate_gold_rows(rng, active_sensors),
        "transit_stops": [
            (n, None, rng.choice(["bus", "Bus", "unknown", None]), *rng.position())
            for n in range(24)
        ],
        "transit_counts": [
            (
                stop_id,
                rng.rarely_null(START + hour * HOUR + rng.choice(TIMESTAMP_OFFSETS)),
            )
            + (
                rng.choice([None, -1, 0, *range(40)]),
                START + rng.randrange(HOURS) * HOUR,
            )
            for stop_id in range(2, 26)
            for hour in rng.choices(range(HOURS), k=HOURS)
        ],
    }


def _generate_gold_rows(rng: _TableGenerator, sensors: list[tuple]) -> list[tuple]:
    delays = [HOUR] * 12 + [
        24 * HOUR,
        24 * HOUR + MICROSECOND,
        -MICROSECOND,
        -900 * HOUR,
    ]
    rows = []
    for sensor_id, station_id, _ in sensors:
        position = rng.position()
        value = rng.value()
        hour = 0
        last_hour = rng.choice([30, HOURS, HOURS, HOURS + 3])
        is_stuck = sensor_id % 11 == 0
        while hour <= last_hour:
            position = rng.position() if rng.random() < 0.05 else position
            value = value if rng.random() < (0.9 if is_stuck else 0.2) else rng.value()
            event_time = START + hour * HOUR + rng.choice(TIMESTAMP_OFFSETS)
            merged_at = event_time + rng.choice(delays)
            if merged_at == event_time + HOUR:
                merged_at = START + (hour // 6 + 2) * 6 * HOUR
            partition_date = (event_time - rng.choice([0, 0, 0, 3]) * HOUR).date()
            fields = station_id, sensor_id, value, event_time, *position, partition_date
            rows += [(*map(rng.rarely_null, fields), merged_at)] * rng.choice(
                [1] * 9 + [3]
            )
            hour += rng.choice([0, 0, *[1] * 24, 3, 4, 6, 7])
    rows.append(
        (2**33, 100, 1.0, parse_utc("1969-12-31 23:59:59.5"), 0.0, 0.0, None, START)
    )
    return rows


def _generate_response_rows(
    rng: _TableGenerator, stations: list[tuple], sensors: list[tuple]
) -> list[tuple]:
    def generate_item():
        if rng.random() < 0.3:
            return rng.choice(EDGE_CASE_ITEMS)
        station_id, sensor_id, event_time = rng.reading(sensors[:6])
        times = {"utc": rng.spelled(event_time), "local": "x"}
        key = (
            "sensorsId"
            if event_time.day % 3
            else ["sensorId", "sensorsid"][sensor_id % 2]
        )
        return make_item(
            "sensorsId", datetime=times, value=rng.value(), locationsId=station_id
        ) | {key: sensor_id}

    rows = []
    for run in range(8):
        run_ts = (
            parse_utc("2024-03-02 23:59:59") + run * 7 * HOUR + run % 2 * MICROSECOND
        )
        for station_id, *_ in stations + stations[:3]:
            body = make_response_body(
                *(generate_item() for _ in range(rng.randrange(4)))
            )
            body = rng.choice(
                [body] * 20 + [body[:-1], body[:50], rng.choice(MALFORMED_BODIES)]
            )
            status = rng.choice([200] * 40 + [304, 400, None])
            rows.append((len(rows), run_ts, station_id, status, body))
    return rows


def _generate_landing_file_rows(
    rng: _TableGenerator, bronze_rows: list[tuple]
) -> list[tuple]:
    file_names = ["a.json", "b c+d%20é.json", "e.json.json", "f.json.tmp", "g.JSON"]
    rows = []
    for folder in ["", "collector_1/", "collector_2/deep/", "k=v/", "x.json/"]:
        for file_name in file_names:
            fields = (
                zip(schemas.FLAT_READING.names, row)
                for row in rng.sample(bronze_rows, 20)
            )
            records = [
                {key: value for key, value in row if value is not None}
                for row in fields
            ]
            text = json.dumps(records, indent=rng.choice([None, 1]))
            edge_case_contents = [
                "",
                "[]",
                text[:-1],
                text + "]",
                json.dumps(records[0]),
            ]
            content = rng.choice([text] * 8 + edge_case_contents)
            rows.append((folder + file_name, START + rng.randrange(9) * HOUR, content))
    return rows


def write_tables(folder: Path, rows_by_table: dict[str, list]) -> None:
    """Write ``rows_by_table`` as Parquet tables. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )


def write_edge_case_tables(folder: Path) -> None:
    """Generate the edge-case tables and write them to ``folder``."""
    write_tables(folder, generate_edge_case_rows())
