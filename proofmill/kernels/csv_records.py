"""Find CSV record boundaries. A newline ends a record only if an even number of quotes precedes it."""

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from proofmill.kernels.remote_files import resolve

_CHUNK_STATS_TYPE = pa.struct(
    {
        "first_start": pa.int64(),
        "feeds": pa.int64(),
        "returns": pa.int64(),
        "regular": pa.bool_(),
    }
)
CHUNK_PROFILE_TYPE = pa.struct(
    {"quotes": pa.int64(), "outlooks": pa.list_(_CHUNK_STATS_TYPE)}
)

# Spark's single-record CSV parser uses this character as its line separator.
_RESERVED = "\uffff".encode()
_BATCH_ROWS = 10_000


def _read_range(uri: str, offset: int, length: int) -> bytes:
    filesystem, path = resolve(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.read_at(min(length, stream.size() - offset), offset)


def _find_unquoted_positions(
    data: np.ndarray, char: str, quotes: np.ndarray, in_quotes: int = 0
) -> np.ndarray:
    """Return the positions of `char` outside quotes. `in_quotes` is 1 if `data` starts inside a quoted field."""
    positions = np.flatnonzero(data == ord(char))
    return positions[(np.searchsorted(quotes, positions) + in_quotes) % 2 == 0]


def _profile_chunk(uri: str, offset: int, length: int) -> tuple:
    raw = (
        _read_range(uri, offset - 1, length + 3)
        if offset
        else b"\n" + _read_range(uri, 0, length + 2)
    )
    if not offset and raw.startswith(codecs.BOM_UTF8, 1):
        raw = b"\n,,," + raw[4:]
    has_header = offset > 0 or not raw[1:].lstrip(b",").startswith((b"\r", b"\n"))
    padded = np.frombuffer(raw + b"\n\n", np.uint8)
    before, current, after = (padded[shift : shift + length] for shift in range(3))
    quotes = np.flatnonzero(current == ord('"'))
    stats = []
    can_open = np.isin(before[quotes], list(b'",\n'))
    can_close = np.isin(after[quotes], list(b'",\r\n'))
    for in_quotes in (0, 1):
        lf_positions, cr_positions = (
            _find_unquoted_positions(current, char, quotes, in_quotes)
            for char in "\n\r"
        )
        is_well_formed = (
            can_open[in_quotes::2].all()
            and can_close[1 - in_quotes :: 2].all()
            and (after[cr_positions] == ord("\n")).all()
        )
        first_start = offset + int(lf_positions[0]) + 1 if len(lf_positions) else None
        stats.append(
            (
                first_start,
                len(lf_positions),
                len(cr_positions),
                bool(is_well_formed) and has_header and _RESERVED not in raw,
            )
        )
    return len(quotes), stats


def survey_chunks(chunks: pa.StructArray) -> pa.StructArray:
    """Profile each (path, offset, length) chunk, returning its quote count (`quotes`) and boundary stats (`outlooks`).

    `outlooks` has two entries: the first assumes the chunk starts outside quotes, the second inside. Each holds the
    offset of the next record, the number of unquoted LF (`feeds`) and CR (`returns`) bytes, and whether quotes only
    enclose whole fields, which is required for quote parity to be reliable.
    """
    return pa.array(
        (_profile_chunk(*chunk.values()) for chunk in chunks.to_pylist()),
        CHUNK_PROFILE_TYPE,
    )


def cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each (`path`, `start`, `stop`) byte range into (`record`, `is_header`) rows, stripping line endings."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        raw = _read_range(split["path"], split["start"], split["stop"] - split["start"])
        raw = raw if split["start"] else raw.removeprefix(codecs.BOM_UTF8)
        data = np.frombuffer(
            (raw.replace(b"\r\n", b"\n") if split["has_returns"] else raw) + b"\n",
            np.uint8,
        )
        offsets = np.append(
            0,
            _find_unquoted_positions(data, "\n", np.flatnonzero(data == ord('"'))) + 1,
        )
        lines = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        for batch_start in range(0, len(lines), _BATCH_ROWS):
            records = pc.binary_slice(
                lines[batch_start : batch_start + _BATCH_ROWS], 0, -1
            ).cast(pa.binary())
            is_header = (
                offsets[batch_start : batch_start + len(records)] + split["start"] == 0
            )
            yield pa.record_batch({"record": records, "is_header": is_header})
