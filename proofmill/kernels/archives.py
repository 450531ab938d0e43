"""Scan WARC records and extract the first response from an archive byte range."""

import base64
import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b, sha1
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa

from proofmill.functions.text import WHITE_SPACE

_RECORD_HEADERS = (
    "warc-record-id",
    "warc-date",
    "warc-target-uri",
    "warc-payload-digest",
    "warc-identified-payload-type",
)

RESPONSE_TYPE = pa.struct(
    {
        **{name.replace("-", "_"): pa.string() for name in _RECORD_HEADERS},
        "http_content_type": pa.string(),
        "body_size": pa.int64(),
        "body": pa.binary(),
    }
)
_INDEXED_HEADERS = {
    "warc_type": "warc-type",
    "warc_record_id": "warc-record-id",
    "warc_date": "warc-date",
    "url": "warc-target-uri",
}
RECORD_SCHEMA = pa.schema(
    {
        "warc_filename": pa.string(),
        "warc_offset": pa.int64(),
        "warc_length": pa.int64(),
        "readable": pa.bool_(),
    }
    | dict.fromkeys(_INDEXED_HEADERS, pa.string())
    | {
        "http_status": pa.int32(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_STEP_BYTES = 1 << 20
_READ_BYTES = 1 << 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})(?![^ \r\n])")
_EMPTY_LINE = re.compile(rb"\n\r?\n")


def _records(data: bytes, body_bytes: int) -> Iterator[tuple[bytes, int]]:
    """Yield a decompressed prefix and the total decompressed size of each intact gzip member.

    The prefix includes both header blocks in full and at least `body_bytes` of the body. The rest is not buffered.
    """
    while data:
        decompressor, prefix, size, target_size = (
            zlib.decompressobj(wbits=31),
            b"",
            0,
            None,
        )
        while not decompressor.eof and (
            chunk := decompressor.decompress(data, max(len(prefix), _STEP_BYTES))
        ):
            data = decompressor.unconsumed_tail
            size = size + len(chunk)
            if target_size is None or len(prefix) < target_size:
                prefix += chunk
                target_size = next(
                    (
                        match.end() + body_bytes
                        for match in islice(_EMPTY_LINE.finditer(prefix), 1, 2)
                    ),
                    None,
                )
        if not decompressor.eof:
            return
        yield prefix, size
        data = decompressor.unused_data


def _parse_headers(record: bytes, start: int, end: int) -> tuple[dict[str, str], int]:
    """Return the headers at `start`, keyed by lowercase name, and the offset of the content that follows."""
    separator = _EMPTY_LINE.search(record, start, end)
    content_start = separator.end() if separator else end
    lines = (
        line.partition(":")
        for line in reversed(
            record[start:content_start].decode(errors="replace").split("\n")
        )
    )
    return {
        name.strip().lower(): value.strip(" \t\r") for name, _, value in lines
    }, content_start


def _parse_first_response(data: bytes, max_body_bytes: int) -> tuple | None:
    for record, size in _records(data, max_body_bytes):
        warc_headers, block_start = _parse_headers(record, 0, size)
        length = warc_headers.get("content-length", "")
        if not (
            record.startswith(b"WARC/")
            and length.isdecimal()
            and (end := block_start + int(length)) <= size
        ):
            return None
        if warc_headers.get("warc-type") == "response":
            http_headers, body_start = _parse_headers(record, block_start, end)
            body = (
                record[body_start:end] if end - body_start <= max_body_bytes else None
            )
            return (
                *(warc_headers.get(name, "") for name in _RECORD_HEADERS),
                http_headers.get("content-type", ""),
                end - body_start,
                body,
            )
    return None


def read_responses(ranges: pa.Array, max_body_bytes: int) -> pa.StructArray:
    """Return the headers and HTTP body of each range's first response, or null if none decodes completely."""

    def try_parse_response(data: bytes | None) -> tuple | None:
        try:
            return _parse_first_response(data or b"", max_body_bytes)
        except (ValueError, zlib.error):
            return None

    return pa.array(map(try_parse_response, ranges.to_pylist()), RESPONSE_TYPE)


class _GzipMemberReader:
    """Read consecutive gzip members from a stream. `position` is the number of compressed bytes consumed."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self.position = 0

    def inflate_next(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            data = self._pending or self._stream.read(_READ_BYTES)
            chunk = decompressor.decompress(data, _STEP_BYTES)
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self.position += len(data) - len(self._pending)
            if not (data or chunk or decompressor.eof):
                raise ValueError("the member is cut off")
            yield chunk


def _buffer_headers(
    buffer: bytearray, chunks: Iterator[bytes], start: int, expected_prefix: bytes
) -> bool:
    """Buffer the headers at `start`, stopping on a prefix mismatch. Return True if the closing blank line is found."""
    search_start = start
    while expected_prefix.startswith(buffer[start : start + len(expected_prefix)]):
        if _EMPTY_LINE.search(buffer, search_start):
            return True
        if (chunk := next(chunks, None)) is None:
            break
        search_start = max(len(buffer) - 2, start)
        buffer += chunk
    return False


def _parse_record_metadata(chunks: Iterator[bytes], max_payload_bytes: int) -> dict:
    """Parse the WARC record in one gzip member into column values, hashing its body incrementally."""
    if not _buffer_headers(buffer := bytearray(), chunks, 0, b"WARC/"):
        raise ValueError("the member holds no record")
    warc_headers, block_start = _parse_headers(buffer, 0, len(buffer))
    if not warc_headers.get("content-length", "").isdecimal():
        raise ValueError("the record has no length")
    end = block_start + int(warc_headers["content-length"])
    row = {
        column: warc_headers[name].strip(WHITE_SPACE)
        for column, name in _INDEXED_HEADERS.items()
        if name in warc_headers
    }
    status_match = None
    if row.get("warc_type") == "response":
        _buffer_headers(buffer, chunks, block_start, b"HTTP/")
        status_match = _STATUS_LINE.match(buffer, block_start, min(end, len(buffer)))
    body_start = (
        _parse_headers(buffer, block_start, min(end, len(buffer)))[1]
        if status_match
        else end
    )

    digest = sha1(usedforsecurity=False)
    size = 0
    payload = bytearray() if end - body_start <= max_payload_bytes else None
    for chunk in chain([buffer], chunks):
        digest.update(
            body_chunk := chunk[max(body_start - size, 0) : max(end - size, 0)]
        )
        size += len(chunk)
        if payload is not None:
            payload += body_chunk
    if size < end:
        raise ValueError("the record is shorter than it says")
    if status_match:
        row.update(
            http_status=int(status_match[1]),
            payload_bytes=end - body_start,
            payload=payload,
        )
        row.update(payload_digest=base64.b32encode(digest.digest()).decode())
    return row


def scan_records(
    stream: BinaryIO,
    filename: str,
    offset: int,
    length: int,
    max_payload_bytes: int = -1,
) -> Iterator[dict]:
    """Yield RECORD_SCHEMA rows that contiguously cover a stream of `length` bytes starting at `offset` in the file."""
    reader, start = _GzipMemberReader(stream), 0
    while start < length:
        try:
            row, end = (
                _parse_record_metadata(reader.inflate_next(), max_payload_bytes)
                | {"readable": True},
                reader.position,
            )
        except (ValueError, zlib.error):
            row, end = {"readable": False}, length
        yield row | {
            "warc_filename": filename,
            "warc_offset": offset + start,
            "warc_length": end - start,
        }
        start = end


def find_record(
    stream: BinaryIO, range_start: int, range_end: int, file_size: int
) -> int | None:
    """Return the first offset in [range_start, range_end) where a complete record starts in a seekable file, or None.

    This is only a heuristic for a gzip member boundary, because a record's body may embed other records verbatim.
    """
    for start in range(range_start, range_end, _READ_BYTES):
        stream.seek(start)
        for match in re.finditer(
            _GZIP_MAGIC,
            stream.read(min(_READ_BYTES, range_end - start) + len(_GZIP_MAGIC) - 1),
        ):
            stream.seek(offset := start + match.start())
            if next(scan_records(stream, "", offset, file_size - offset))["readable"]:
                return offset
    return None


def blake2b_hex(texts: pa.Array, digest_size: int) -> pa.Array:
    return pa.array(
        (
            blake2b(t.encode(), digest_size=digest_size).hexdigest()
            for t in texts.to_pylist()
        ),
        pa.string(),
    )
