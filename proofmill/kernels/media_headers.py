"""Parse the SVG and WAV header fields used by the asset rules."""

import struct
from xml.etree import ElementTree

import pyarrow as pa

MEDIA_HEADER_TYPE = pa.struct(
    {
        "width": pa.string(),
        "height": pa.string(),
        "view_box": pa.string(),
        "sample_rate": pa.int64(),
        "frame_bytes": pa.int64(),
        "data_bytes": pa.int64(),
    }
)
_PCM, _EXTENSIBLE = b"\x01\x00", b"\xfe\xff"


def _parse_svg_header(payload: bytes) -> dict | None:
    try:
        root = ElementTree.fromstring(payload)
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    if root.tag.rpartition("}")[2] != "svg":
        return None
    return {
        "width": root.get("width"),
        "height": root.get("height"),
        "view_box": root.get("viewBox"),
    }


def _parse_pcm_header(payload: bytes) -> dict | None:
    if payload[:4] != b"RIFF" or payload[8:12] != b"WAVE":
        return None
    offset, fmt_chunk = 12, b""
    while offset + 8 <= len(payload):
        chunk_id, size = struct.unpack_from("<4sI", payload, offset)
        if chunk_id == b"fmt ":
            fmt_chunk = payload[offset + 8 : offset + 8 + size]
        elif chunk_id == b"data" and fmt_chunk:
            if (
                len(fmt_chunk) < 16
                or (
                    fmt_chunk[24:26]
                    if fmt_chunk.startswith(_EXTENSIBLE)
                    else fmt_chunk[:2]
                )
                != _PCM
            ):
                return None
            channels, sample_rate, bit_depth = struct.unpack_from("<2xHI6xH", fmt_chunk)
            return {
                "sample_rate": sample_rate,
                "frame_bytes": channels * ((bit_depth + 7) // 8),
                "data_bytes": size,
            }
        offset += 8 + size + size % 2
    return None


def read_media_headers(assets: pa.StructArray) -> pa.StructArray:
    """Parse the header of each (modality, payload) asset, returning null for missing or malformed payloads."""
    parsers = {"image": _parse_svg_header, "audio": _parse_pcm_header}
    headers = (
        parsers[a["modality"]](a["payload"]) if a["payload"] else None
        for a in assets.to_pylist()
    )
    return pa.array(headers, MEDIA_HEADER_TYPE)
