"""Serialize and parse WARC 1.1 records (ISO 28500) and the ``.warc.zst`` files that contain them.

Each file starts with a skippable frame containing a Zstandard dictionary. Every record is then compressed
as a separate frame, which allows random access by offset while the dictionary covers shared boilerplate.
"""

from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha1
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import zstandard

# Magic number that the format specifies for the dictionary's skippable frame.
_DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_CHUNK_BYTES = 16 << 10


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or its content does not match its lengths and digests."""


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of header fields and a content block."""

    fields: Mapping[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return header.encode() + _DOUBLE_CRLF + self.block + _DOUBLE_CRLF

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse exactly one record, validating the payload digest if it is a response."""
        header, _, body = data.partition(_DOUBLE_CRLF)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.pop("Content-Length", -1))
        if not version.startswith("WARC/") or body[length:] != _DOUBLE_CRLF:
            raise CorruptArchiveError("a frame does not hold exactly one record")
        record = cls(fields, body[:length])
        if record.payload is not None and fields.get(
            "WARC-Payload-Digest"
        ) != _payload_digest(record.payload):
            raise CorruptArchiveError(
                f"the payload of {fields.get('WARC-Record-ID')} does not match its digest"
            )
        return record

    @property
    def payload(self) -> bytes | None:
        """The HTTP body of a response, or ``None`` for other record types."""
        return (
            self.block.partition(_DOUBLE_CRLF)[2]
            if self.fields["WARC-Type"] == "response"
            else None
        )


def build_warcinfo_record(file_name: str, date: str) -> Record:
    """Build the ``warcinfo`` record, which comes first in a file and describes it."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: sensorlake\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(
    page: Mapping, original: Mapping | None, payload: bytes, date: str
) -> Record:
    """Build a response record, or a revisit record if ``original`` is given.

    ``page`` and ``original`` have the keys ``page_id``, ``url`` and ``name``.
    """
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["name"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": _payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["WARC-Page-ID"] = str(page["page_id"])
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["name"]),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return Record(fields, http_header + _DOUBLE_CRLF + (b"" if original else payload))


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed


def read_dictionary(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read a file's dictionary frame and return a decompressor for the remaining frames."""
    header = file.read(8)
    if header[:4] != _DICTIONARY_FRAME_MAGIC:
        raise CorruptArchiveError("the file does not begin with a dictionary")
    dictionary = file.read(int.from_bytes(header[4:], "little"))
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream all records from a file, holding only one in memory at a time."""
    decompressor, buffer = read_dictionary(file), b""
    while buffer := buffer or file.read(_READ_CHUNK_BYTES):
        stream = decompressor.decompressobj()
        parts = [stream.decompress(buffer)]
        while not stream.eof:
            if not (chunk := file.read(_READ_CHUNK_BYTES)):
                raise CorruptArchiveError("the file ends within a record")
            parts.append(stream.decompress(chunk))
        buffer = stream.unused_data
        yield Record.parse(b"".join(parts))


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a url so that a line break in it cannot inject a header field."""
    return quote(url, safe=punctuation) if url else "about:blank"
