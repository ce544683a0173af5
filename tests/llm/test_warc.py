"""Tests for WARC archives: file layout, round trips, task failures and corruption."""

import io
import shutil
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard

from sensorlake.llm import queries, warc, warc_format
from sensorlake.sources import folders
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tests.rows import inject_failure

CAPTURE_TIME = datetime(2024, 3, 7, 12, tzinfo=UTC)
SITE_PAGES = [
    (
        n,
        f"http://example.com/{n}",
        f"<nav>{generate_text(0, 200)}</nav><p>{generate_text(n, 20)}</p>",
    )
    for n in range(1, 200)
]


def create_pages_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def write_archives(spark, folder: Path, rows: list[tuple], **settings) -> list[Path]:
    pages_df = with_conflicting_columns(
        create_pages_df(spark, rows), "payload", "content", "original", "page", "lot"
    )
    warc.write_archive(
        pages_df, str(folder), CAPTURE_TIME, warc.ArchiveSettings(**settings)
    )
    return sorted(folder.glob("*.warc.zst"))


def read_archived_rows(spark, folder: Path, *columns: str) -> list[tuple]:
    records_df = warc.resolve_revisits(warc.read_archive(spark, str(folder))).select(
        *columns
    )
    return sorted(map(tuple, records_df.collect()), key=str)


@pytest.mark.parametrize("plan", ["many_tasks", "without_broadcasts"])
def test_edge_case_pages_round_trip(spark, tmp_path, request, plan):
    request.getfixturevalue(plan)
    # A synthetic payload and URL that mimic WARC headers.
    spoofed_payload = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        ((7, "http://a/7", spoofed_payload), "http://a/7", "revisit", 3),
        (
            (3, "http://a/é b\r\nWARC-Type: x", spoofed_payload),
            "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x",
            "response",
            None,
        ),
        ((None, "http://a/", spoofed_payload), "http://a/", "revisit", 3),
        ((4, None, None), "about:blank", "response", None),
        ((5, "", ""), "about:blank", "revisit", 4),
        ((6, "http://a/long", LONG_TEXT), "http://a/long", "response", None),
        *[((8, "http://a/1", "same"), "http://a/1", "response", None)] * 2,
        ((8, "http://a/2", "same"), "http://a/2", "revisit", 8),
        *[((n, "http://a/", "same"), "http://a/", "revisit", 8) for n in range(10, 40)],
    ]
    write_archives(spark, tmp_path / "an archive", [case[0] for case in cases])
    expected = [
        (page_id, (html or "").encode(), *expected_fields)
        for (page_id, _, html), *expected_fields in cases
    ]
    actual = read_archived_rows(
        spark,
        tmp_path / "an archive",
        "page_id",
        "payload",
        "url",
        "record_type",
        "refers_to",
    )
    assert actual == sorted(expected, key=str)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(n, "http://a/", html) for n, html in enumerate(["abc", "abc", "éé", "éé"])]
    write_archives(spark, tmp_path / "a", rows, min_revisit_bytes=4)
    assert read_archived_rows(spark, tmp_path / "a", "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_minimal_archives_round_trip_and_reject_overwrite(spark, tmp_path, rows):
    assert len(write_archives(spark, tmp_path / "a", rows)) == len(rows)
    assert read_archived_rows(spark, tmp_path / "a", "page_id") == [
        row[:1] for row in rows
    ]
    with pytest.raises(FileExistsError):
        write_archives(spark, tmp_path / "a", rows)


def test_each_record_decompresses_independently_with_file_dictionary(spark, tmp_path):
    files = {
        file.name: file.read_bytes()
        for file in write_archives(spark, tmp_path / "a", SITE_PAGES, file_bytes=30_000)
    }
    index = warc.read_index(spark, str(tmp_path / "a"))
    entries = index.sort("page_id").collect()
    size_without_dictionary = 0
    assert len(files) > 3 and len(entries) == len(SITE_PAGES)
    for (_, url, html), entry in zip(SITE_PAGES, entries):
        data = files[entry.file]
        assert data[:4] == b"\x5d\x2a\x4d\x18"
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(f"{html}\r\n\r\n".encode())
        assert (
            f"WARC-Date: 2024-03-07T12:00:00Z\r\nWARC-Target-URI: {url}\r\n".encode()
            in record
        )
        size_without_dictionary += len(zstandard.compress(record, 6))
    assert sum(entry.length for entry in entries) < size_without_dictionary / 3

    fetched = (
        warc.fetch_records(index.filter("page_id % 50 = 0"), str(tmp_path / "a"))
        .sort("page_id")
        .collect()
    )
    assert [
        (row.page_id, row.url, row.payload.decode()) for row in fetched
    ] == SITE_PAGES[49::50]


def test_files_from_failed_tasks_are_not_published(spark, tmp_path, monkeypatch):
    original_read_index = warc.read_index

    def read_index_with_orphan_file(spark, folder):
        staging = Path(folder, "_staging")
        shutil.copy(next(staging.glob("*.zst")), staging / "lost.warc.zst")
        return original_read_index(spark, folder)

    monkeypatch.setattr(warc, "read_index", read_index_with_orphan_file)
    write_archives(spark, tmp_path / "a", SITE_PAGES)
    assert warc.read_archive(spark, str(tmp_path / "a")).count() == len(SITE_PAGES)


def test_detects_corruption(spark, tmp_path):
    # The corruption is synthetic.
    data = write_archives(spark, tmp_path / "a", SITE_PAGES)[0].read_bytes()
    for corrupted in (
        data[:-9],
        data[1:],
        data[:-30] + bytes([data[-30] ^ 1]) + data[-29:],
    ):
        with pytest.raises((warc_format.CorruptArchiveError, zstandard.ZstdError)):
            list(warc_format.read_records(io.BytesIO(corrupted)))
    record = bytes(list(warc_format.read_records(io.BytesIO(data)))[-1])
    for corrupted in (record.replace(b"<nav>", b"<NAV>"), record + record, record[:-1]):
        with pytest.raises(warc_format.CorruptArchiveError):
            warc_format.Record.parse(corrupted)


def test_verification_reports_corrupt_records_and_intact_records_are_recoverable(
    spark, tmp_path
):
    folder = str(tmp_path / "a")
    files = write_archives(spark, tmp_path / "a", SITE_PAGES, file_bytes=30_000)
    entries = warc.verify_archive(spark, folder).sort("offset").collect()
    assert [entry.problem for entry in entries] == [None] * len(SITE_PAGES)

    # The corruption is synthetic.
    entries_by_file = {
        file: [entry for entry in entries if entry.file == file.name] for file in files
    }
    *_, missing_file, bad_header_file, bit_flipped_file, truncated_file = sorted(
        files, key=lambda file: len(entries_by_file[file])
    )
    missing_file.unlink()
    bad_header_file.write_bytes(bad_header_file.read_bytes()[1:])
    data = bytearray(bit_flipped_file.read_bytes())
    data[entries_by_file[bit_flipped_file][1].offset + 20] ^= 1
    bit_flipped_file.write_bytes(data)
    truncated_file.write_bytes(
        truncated_file.read_bytes()[: entries_by_file[truncated_file][-1].offset - 2]
    )
    entries_by_problem = {
        "missing file": entries_by_file[missing_file],
        "damaged dictionary": entries_by_file[bad_header_file],
        "damaged record": [
            entries_by_file[bit_flipped_file][1],
            *entries_by_file[truncated_file][-2:],
        ],
    }
    expected = {
        entry.page_id: problem
        for problem, affected in entries_by_problem.items()
        for entry in affected
    }
    results = warc.verify_archive(spark, folder)
    assert {
        row.page_id: row.problem for row in results.collect() if row.problem
    } == expected
    recovered = warc.fetch_records(results.filter("problem IS NULL"), folder).collect()
    intact_pages = [page for page in SITE_PAGES if page[0] not in expected]
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in recovered)
        == intact_pages
    )


def test_verification_detects_page_id_mismatch_in_index(spark, tmp_path, monkeypatch):
    write_archives(spark, tmp_path / "a", [(None, None, None), (1, "http://a/", "x")])
    shifted_index = warc.read_index(spark, str(tmp_path / "a")).selectExpr(
        "page_id + 1 AS page_id", "* EXCEPT (page_id)"
    )
    monkeypatch.setattr(warc, "read_index", lambda *_: shifted_index)
    results = warc.verify_archive(spark, str(tmp_path / "a")).collect()
    assert {row.page_id: row.problem for row in results} == {
        None: None,
        2: "other record",
    }


def test_archived_pages_query_stores_duplicates_as_revisits(spark, exported, tmp_path):
    rows = sorted(
        queries.read_table(spark, exported, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    rows += [(10**9 + n, "http://copy/", rows[n % 7].html) for n in range(30)]
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_payload, expected = {}, []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_fields = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert (
        sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()))
        == expected
    )


def test_partially_published_archive_is_unreadable_until_finished(spark, tmp_path):
    folder = tmp_path / "archive"
    with inject_failure(folders, "move", 2):
        write_archives(spark, folder, SITE_PAGES)
    assert len(list(folder.glob("*.warc.zst"))) == 1
    with pytest.raises(RuntimeError, match="call finish_archive"):
        warc.read_archive(spark, str(folder))
    for _ in range(2):
        assert warc.finish_archive(spark, str(folder)).count() == len(SITE_PAGES)
    assert sorted(read_archived_rows(spark, folder, "page_id", "url")) == [
        page[:2] for page in SITE_PAGES
    ]


def test_possibly_incomplete_archive_cannot_be_read_or_finished(spark, tmp_path):
    with inject_failure(folders, "move"):
        write_archives(spark, tmp_path / "archive", SITE_PAGES)
    for job in (warc.read_archive, warc.finish_archive):
        with pytest.raises(RuntimeError, match="write it anew"):
            job(spark, str(tmp_path / "archive"))
