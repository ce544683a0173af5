"""Write web pages to dictionary-compressed WARC files and read them back.

An archive is a folder of ``.warc.zst`` files plus an ``_index`` table with the location of each page's
record. Payloads are deduplicated: duplicates get a revisit record that references the original response.

Each task streams its rows to its own files under ``_staging``. Only files listed in the committed
index are moved into the folder, so failed or retried tasks never produce duplicate records. An empty
marker file tracks the archive's state, so a partial write is never read as a complete archive.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm import warc_format
from sensorlake.llm.joins import join_lookup, temp_column_name
from sensorlake.llm.texts import (
    SLICE_BYTES,
    SLICE_ROWS,
    quoted_col,
    iter_slices,
    sanitize_text,
)
from sensorlake.llm.warc_format import Record
from sensorlake.session import get_task_count
from sensorlake.sources import folders
from sensorlake.sources.scratch import materialize

_FILE_SUFFIX = ".warc.zst"
_WRITING = "_WRITING"
_WRITTEN = "_WRITTEN"
_COMPLETE = "_COMPLETE"
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_VALIDATION_SCHEMA = _INDEX_SCHEMA.append(pa.field("problem", pa.string()))
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_CORRUPTION_ERRORS = (ValueError, KeyError, zstandard.ZstdError)
# Dictionary training fails with too few samples, so smaller sets are repeated to reach this minimum.
_MIN_DICTIONARY_SAMPLES = 64


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing an archive.

    Payloads under ``min_revisit_bytes`` are never deduplicated. The compression dictionary is trained
    on at most ``sample_records`` records, sampled by hash, with each payload truncated to
    ``sample_payload_bytes``. It only affects the archive's size. Files roll over at ``file_bytes``.
    """

    min_revisit_bytes: int = 0
    dictionary_bytes: int = 110 << 10
    sample_records: int = 2_000
    sample_payload_bytes: int = 16 << 10
    level: int = 6
    file_bytes: int = 256 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Among pages with identical payloads, the one with the smallest id becomes the response and the rest
    become revisits. Null ids sort last, and ties are broken by the smallest url. Duplicate rows write
    the same record again. Null html becomes an empty payload, and payloads are never truncated. A null
    or empty url becomes ``about:blank``; whitespace, control and non-ASCII characters in a url are
    percent-encoded. Empty input produces an archive with no WARC files. Other columns are ignored.

    Records are timestamped with ``captured_at`` (default: now). Returns the archive's index.
    """
    spark = pages.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = _with_originals(_build_captures(pages, date), settings)
    dictionary = _train_dictionary(pages, date, settings)

    staging_dir = f"{folder}/_staging"
    folders.make_marker(spark, f"{folder}/{_WRITING}")
    folders.make_folder(spark, staging_dir)
    write_partition = partial(
        _write_warc_files,
        folders.get_task_uri(spark, staging_dir),
        dictionary,
        date,
        settings,
    )
    captures.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/_index")
    folders.move(spark, f"{folder}/{_WRITING}", f"{folder}/{_WRITTEN}")
    return finish_archive(spark, folder)


def finish_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Commit an archive by moving its staged files into place, and return its index.

    This recovers a :func:`write_archive` that was interrupted after its last record, and is a no-op on a
    complete archive. A write interrupted earlier raises an error and must be rerun to a new folder.
    """
    if not folders.exists(spark, f"{folder}/{_WRITTEN}"):
        _require_finished_archive(spark, folder)
        return read_index(spark, folder)
    index = read_index(spark, folder)
    for row in index.select("file").distinct().toLocalIterator():
        if not folders.exists(spark, f"{folder}/{row.file}"):
            folders.move(spark, f"{folder}/_staging/{row.file}", f"{folder}/{row.file}")
    folders.move(spark, f"{folder}/{_WRITTEN}", f"{folder}/{_COMPLETE}")
    return index


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``page_id`` with the ``file``, ``offset`` and ``length`` of its frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/_index"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all response and revisit records in ``folder`` without using the index.

    A response has a ``payload``, validated against its ``payload_digest`` (SHA-1 in base32). A
    revisit references the ``record_id`` of its response in ``original_id``. A corrupt file fails
    the job, and an unfinished archive raises an error.
    """
    _require_finished_archive(spark, folder)
    uri = folders.get_task_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = folders.resolve_arrow_path(uri)
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with fs.open_input_stream(
                f"{root}/{file_name}", compression=None, buffer_size=SLICE_BYTES
            ) as file:
                yield from _to_record_batches(warc_format.read_records(file))

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_FILE_SUFFIX}")
        .load(folder)
    )
    return files.select(F.substring_index("path", "/", -1).alias("file")).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Like :func:`read_archive`, but read only the frames of the given index ``entries``."""
    uri = folders.get_task_uri(entries.sparkSession, folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = folders.resolve_arrow_path(uri)
        for file_name, file_entries in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("file"),
        ):
            with fs.open_input_file(f"{root}/{file_name}") as file:
                decompress = warc_format.read_dictionary(file).decompress
                frames = (
                    file.read_at(entry["length"], entry["offset"])
                    for entry in file_entries
                )
                yield from _to_record_batches(
                    Record.parse(decompress(frame)) for frame in frames
                )

    return _partition_by_file_offset(
        entries.select("file", "offset", "length")
    ).mapInArrow(fetch_partition, from_arrow_schema(_RECORD_SCHEMA))


def verify_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return every index entry with a ``problem`` column, which is null for valid records.

    The possible problems are "missing file", "damaged dictionary", "damaged record" and "other record".
    A corrupt frame does not affect other frames, so :func:`fetch_records` can still recover the valid
    entries. A revisit is validated on its own frame only. Other I/O errors fail the job and are never
    reported as corruption.
    """
    uri = folders.get_task_uri(spark, folder)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = folders.resolve_arrow_path(uri)
        for batch in batches:
            by_file = groupby(batch.to_pylist(), itemgetter("file"))
            problems = [
                problem
                for file_name, entries in by_file
                for problem in _verify_file_entries(fs, f"{root}/{file_name}", entries)
            ]
            yield batch.append_column("problem", pa.array(problems, pa.string()))

    return _partition_by_file_offset(read_index(spark, folder)).mapInArrow(
        verify_partition, from_arrow_schema(_VALIDATION_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add the response's page id as ``refers_to``.

    These columns are null for a revisit whose response is missing from ``records``.
    """
    records = materialize(records, "records")
    original_col = temp_column_name()
    referenced_ids = records.select(F.col("original_id").alias("record_id")).distinct()
    originals = (
        join_lookup(records, referenced_ids, ["record_id"], "left_semi")
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(
            F.first(F.struct("page_id", *map(quoted_col, columns))).alias(original_col)
        )
    )
    is_revisit = F.col("original_id").isNotNull()
    resolved_cols = {
        "refers_to": F.col(original_col)["page_id"],
        **{name: F.col(original_col)[name] for name in columns},
    }
    revisits = (
        join_lookup(records.where(is_revisit), originals, ["original_id"], "left")
        .withColumns(resolved_cols)
        .drop(original_col)
    )
    return (
        records.where(~is_revisit)
        .withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(revisits)
    )


def _require_finished_archive(spark: SparkSession, folder: str) -> None:
    for marker, hint in (
        (_WRITING, "if its writer has stopped, write it anew"),
        (_WRITTEN, "call finish_archive"),
    ):
        if folders.exists(spark, f"{folder}/{marker}"):
            raise RuntimeError(f"the archive {folder} is unfinished; {hint}")


def _partition_by_file_offset(entries: DataFrame) -> DataFrame:
    """Repartition index entries by file and sort each partition by file and offset.

    The partition count is explicit because entries are tiny compared to their records, so Spark
    must not size the tasks by input bytes.
    """
    return entries.repartition(
        get_task_count(entries.sparkSession), "file"
    ).sortWithinPartitions("file", "offset")


def _verify_file_entries(
    fs: FileSystem, path: str, entries: Iterable[dict]
) -> list[str | None]:
    try:
        file = fs.open_input_file(path)
    except FileNotFoundError:
        return ["missing file" for _ in entries]
    with file:
        try:
            decompressor = warc_format.read_dictionary(file)
        except _CORRUPTION_ERRORS:
            return ["damaged dictionary" for _ in entries]
        return [_verify_entry(file, decompressor, entry) for entry in entries]


def _verify_entry(
    file: pa.NativeFile, decompressor: zstandard.ZstdDecompressor, entry: dict
) -> str | None:
    data = (
        file.read_at(entry["length"], entry["offset"])
        if entry["offset"] < file.size()
        else b""
    )
    # Use streaming decompression so a corrupt size in the frame header cannot trigger a huge allocation.
    stream = decompressor.decompressobj()
    try:
        page_id = Record.parse(stream.decompress(data)).fields.get("WARC-Page-ID")
    except _CORRUPTION_ERRORS:
        return "damaged record"
    if not stream.eof or stream.unused_data:
        return "damaged record"
    return None if (page_id and int(page_id)) == entry["page_id"] else "other record"


def _build_captures(pages: DataFrame, date: str) -> DataFrame:
    """Return each row's ``payload``, its ``content`` hash, and a ``page`` struct that sorts by precedence."""
    payload = sanitize_text("html").cast("binary")
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    hashed_pages = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    record_key = F.sha2(
        F.to_json(F.struct("page_id", "url", "content", F.lit(date))), 256
    ).alias("name")
    return hashed_pages.select(
        "content",
        "payload",
        F.struct(F.isnull("page_id"), "page_id", "url", record_key).alias("page"),
    )


def _with_originals(captures: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Add the ``original`` page of each revisit. Duplicates are aggregated map-side before the shuffle."""
    originals = (
        captures.where(F.length("payload") >= settings.min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    original = F.when(F.col("original.name") != F.col("page.name"), F.col("original"))
    return join_lookup(captures, originals, ["content"], "left").select(
        "page", original.alias("original"), "payload"
    )


def _train_dictionary(pages: DataFrame, date: str, settings: ArchiveSettings) -> bytes:
    """Train a Zstandard dictionary on a sample of the pages.

    Sampling hashes only ids and urls, so only the sampled payloads leave the executors.
    """
    sample_hash = F.xxhash64("page_id", "url")
    max_hash = (
        pages.select(sample_hash.alias("lot"))
        .sort("lot")
        .limit(settings.sample_records)
        .agg(F.max("lot"))
        .first()[0]
    )
    if max_hash is None:
        return b""
    sampled_captures = _build_captures(
        pages.where(sample_hash <= max_hash), date
    ).select(
        "page",
        F.substring("payload", 1, settings.sample_payload_bytes).alias("payload"),
    )
    rows = sampled_captures.take(settings.sample_records)
    samples = sorted(
        bytes(warc_format.build_page_record(row.page, None, bytes(row.payload), date))
        for row in rows
    )
    samples *= -(-_MIN_DICTIONARY_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        settings.dictionary_bytes, samples, level=settings.level
    ).as_bytes()


def _write_warc_files(
    uri: str,
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's captures to WARC files and yield their index entries."""
    fs, root = folders.resolve_arrow_path(uri)
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        settings.level, compression_dict, write_checksum=True
    ).compress
    captures = (
        row
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
        for row in batch[row_slice].to_pylist()
    )
    for first_capture in captures:
        file_name = f"{uuid4().hex}{_FILE_SUFFIX}"
        entries = []
        with fs.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=SLICE_BYTES
        ) as file:
            offset = file.write(warc_format.build_dictionary_frame(dictionary))
            offset += file.write(
                compress(bytes(warc_format.build_warcinfo_record(file_name, date)))
            )
            for capture in chain([first_capture], captures):
                length = file.write(
                    compress(bytes(warc_format.build_page_record(**capture, date=date)))
                )
                entries.append(
                    dict(
                        page_id=capture["page"]["page_id"],
                        file=file_name,
                        offset=offset,
                        length=length,
                    )
                )
                offset += length
                if len(entries) == SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
                if offset >= settings.file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _to_record_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        fields = record.fields
        if fields["WARC-Type"] not in ("response", "revisit"):
            continue
        rows.append(
            {
                "page_id": (
                    int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
                ),
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "record_id": fields["WARC-Record-ID"],
                "original_id": fields.get("WARC-Refers-To"),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                "payload": record.payload,
            }
        )
        batch_bytes += len(record.block)
        if batch_bytes >= SLICE_BYTES or len(rows) == SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
