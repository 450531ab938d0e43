"""File I/O for Spark tasks: listing, reading, writing and byte-range reads.

Only a missing file yields null. Any other storage error fails the task, so that Spark
retries it and an outage is never recorded as missing data.
"""

import hashlib
import os
import sys
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

from proofmill.errors import ThrottledError

RangeReader = Callable[[str, int, int, float], bytes | None]
"""Reads a byte range, given a file name, offset, length and timeout in seconds.

Returns fewer bytes at end of file and None if the file is missing. Raises ThrottledError when rate limited.
"""

HTTP_PREFIXES = ("http://", "https://")
TIMEOUT_SECONDS = 60.0

_SCHEMES = ("file", "s3", "s3a", "gs", "hdfs", "viewfs")
_CHUNK_BYTES = 1 << 22


def is_supported_uri(uri: str) -> bool:
    """Return whether tasks can open a fully qualified URI without Spark's readers."""
    return urlsplit(uri).scheme in _SCHEMES


def resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path, which is not percent-encoded, to an Arrow filesystem and path."""
    uri = (
        uri.replace("s3a://", "s3://", 1)
        if urlsplit(uri).scheme
        else f"file:{os.path.abspath(uri)}"
    )
    filesystem, path = FileSystem.from_uri(quote(uri, safe="/:@"))
    return filesystem, path.rstrip("/")


def _http_get(
    url: str, limit: int, offset: int | None = None, timeout: float = TIMEOUT_SECONDS
) -> bytes | None:
    headers = (
        {} if offset is None else {"Range": f"bytes={offset}-{offset + limit - 1}"}
    )
    try:
        with urllib.request.urlopen(
            urllib.request.Request(url, headers=headers), timeout=timeout
        ) as response:
            if not headers:
                return response.read(limit)
            if response.status != HTTPStatus.PARTIAL_CONTENT:
                raise OSError(f"{url} ignored a range request")
            # Read the full body, since a sized read would not detect a dropped connection.
            return response.read()[:limit]
    except HTTPError as error:
        if error.code == HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE:
            return b""
        if error.code in (HTTPStatus.NOT_FOUND, HTTPStatus.GONE):
            return None
        if error.code in (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE):
            retry_after = error.headers.get("Retry-After", "")
            raise ThrottledError(
                f"{url} answered {error.code}",
                int(retry_after) if retry_after.isdecimal() else 0,
            ) from error
        raise


def make_range_reader(root: str) -> RangeReader:
    """Create a range reader for a directory or base URL. Paths that escape `root` are treated as missing."""
    resolved_root = []

    def read_range(name: str, offset: int, length: int, timeout: float) -> bytes | None:
        if name.startswith("/") or ".." in name.split("/") or "\0" in name:
            return None
        if root.startswith(HTTP_PREFIXES):
            return _http_get(
                f"{root.rstrip('/')}/{quote(name)}", length, offset, timeout
            )
        filesystem, base_dir = resolved_root[:] = resolved_root or resolve(root)
        if not (info := filesystem.get_file_info(f"{base_dir}/{name}")).is_file:
            return None
        with filesystem.open_input_file(info.path) as stream:
            return (
                stream.read_at(min(length, info.size - offset), offset)
                if offset < info.size
                else b""
            )

    return read_range


def files_exist(names: pa.Array, root: str) -> pa.Array:
    """Return whether each name is an existing file under `root`."""
    filesystem, base_dir = resolve(root)
    file_infos = filesystem.get_file_info(
        [f"{base_dir}/{name}" for name in names.to_pylist()]
    )
    return pa.array([info.is_file for info in file_infos], pa.bool_())


def read_files(names: pa.Array, root: str) -> pa.Array:
    """Read the contents of each named file under `root`."""
    read_range = make_range_reader(root)
    return pa.array(
        (
            read_range(name, 0, sys.maxsize, TIMEOUT_SECONDS)
            for name in names.to_pylist()
        ),
        pa.binary(),
    )


def list_folders(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """List each directory non-recursively, yielding every entry's `name` (relative to `root`) and `is_folder` flag."""
    filesystem, base_dir = resolve(root)
    for batch in batches:
        for name in batch["name"].to_pylist():
            file_infos = filesystem.get_file_info(
                FileSelector(f"{base_dir}/{name}".rstrip("/"))
            )
            names = pa.array(
                [info.path[len(base_dir) + 1 :] for info in file_infos], pa.string()
            )
            is_folder = pa.array(
                [info.type == FileType.Directory for info in file_infos], pa.bool_()
            )
            yield pa.record_batch({"name": names, "is_folder": is_folder})


def write_atomically(
    filesystem: FileSystem, path: str, content: bytes | pa.Buffer
) -> None:
    """Write via a temporary file so that readers never see partial content, even with concurrent task attempts."""
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path := f"{parent_dir}/.{uuid.uuid4().hex}", compression=None
    ) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's `content` to `name` under `root`, and yield the batches without the `content` column."""
    filesystem, base_dir = resolve(root)
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            write_atomically(filesystem, f"{base_dir}/{name}", content.as_buffer())
        yield batch.drop_columns("content")


def download(uris: pa.Array, max_bytes: int) -> pa.Array:
    """Download each HTTP(S) URL, reading up to `max_bytes` + 1 bytes so that callers can detect oversized responses."""
    payloads = (
        _http_get(uri, max_bytes + 1) if uri.lower().startswith(HTTP_PREFIXES) else None
        for uri in uris.to_pylist()
    )
    return pa.array(payloads, pa.binary())


def digest_files(uris: pa.Array) -> pa.StructArray:
    """Compute the size and SHA-256 checksum of each file, reading it in chunks."""
    results = []
    for uri in uris.to_pylist():
        filesystem, path = resolve(uri)
        digest, size = hashlib.sha256(), 0
        with filesystem.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                digest.update(chunk)
                size += len(chunk)
        results.append((size, digest.hexdigest()))
    return pa.array(results, pa.struct({"bytes": pa.int64(), "sha256": pa.string()}))
