"""Minimal image support without an imaging library: 8-bit greyscale PNG decoding and PNG/JPEG integrity checks."""

import struct
import zlib
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_GREY8_IHDR_FIELDS = b"\x08\x00\x00\x00\x00"
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4

# JPEG markers: start and end of image (SOI, EOI), start of frame (SOF) and start of scan (SOS).
_JPEG_START, _JPEG_END = b"\xff\xd8", b"\xff\xd9"
_JPEG_SOF_MARKERS = {0xFFC0, 0xFFC1, 0xFFC2, 0xFFC3, 0xFFC9, 0xFFCA, 0xFFCB}
_JPEG_SOS_MARKER = 0xFFDA

_STRIP_PIXELS = 1 << 22


def is_grey_png(content: bytes) -> bool:
    return content.startswith(_PNG_SIGNATURE) and content[24:29] == _GREY8_IHDR_FIELDS


def png_shape(content: bytes) -> tuple[int, int]:
    return struct.unpack_from(">II", content, 16)[::-1]


def is_well_formed(content: bytes) -> bool:
    """Return whether `content` is a structurally complete PNG or JPEG file."""
    try:
        if content.startswith(_PNG_SIGNATURE):
            return bool(_read_idat_chunks(content))
        offset, markers = len(_JPEG_START), []
        while (
            content.startswith(_JPEG_START)
            and content[offset] == 0xFF
            and _JPEG_SOS_MARKER not in markers[-1:]
        ):
            marker, size = struct.unpack_from(">HH", content, offset)
            offset += 2 + size
            markers.append(marker)
        return (
            _JPEG_SOS_MARKER in markers
            and not _JPEG_SOF_MARKERS.isdisjoint(markers)
            and _JPEG_END in content[offset:]
        )
    except (IndexError, ValueError, struct.error):
        return False


def _read_idat_chunks(content: bytes) -> bytes:
    offset = len(_PNG_SIGNATURE)
    chunk_type = b""
    idat_chunks = []
    while chunk_type != b"IEND":
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunk = content[offset + 4 : offset + 8 + size]
        if struct.unpack_from(">I", content, offset + 8 + size) != (zlib.crc32(chunk),):
            raise ValueError("a checksum is wrong")
        idat_chunks += [chunk[4:]] if chunk_type == b"IDAT" else []
        offset += 12 + size
    return b"".join(idat_chunks)


def grey_png_strips(
    content: bytes, strip_pixels: int = _STRIP_PIXELS
) -> Iterator[np.ndarray]:
    """Decode a greyscale PNG in strips of rows to bound memory use. Raises ValueError if the image is malformed."""
    (height, width), decompressor, prev_row = (
        png_shape(content),
        zlib.decompressobj(),
        0,
    )
    if not height * width:
        raise ValueError("the image is empty")
    try:
        compressed = _read_idat_chunks(content)
        for top in range(0, height, step := max(strip_pixels // width, 1)):
            num_rows = min(step, height - top)
            scanlines = np.frombuffer(
                decompressor.decompress(compressed, num_rows * (width + 1)), np.uint8
            ).reshape(num_rows, width + 1)
            yield (strip := _unfilter(scanlines, prev_row))
            compressed, prev_row = decompressor.unconsumed_tail, strip[-1]
    except (struct.error, zlib.error) as error:
        raise ValueError("the image is truncated or corrupt") from error


def _unfilter(scanlines: np.ndarray, prev_row: np.ndarray | int) -> np.ndarray:
    filter_types = scanlines[:, 0]
    pixels = scanlines[:, 1:].copy()
    if filter_types.max() > _PAETH:
        raise ValueError("a row has an unknown filter")
    pixels[filter_types == _SUB] = pixels[filter_types == _SUB].cumsum(
        axis=1, dtype=np.uint8
    )
    if filter_types.max() >= _AVERAGE:
        return _unfilter_by_diagonals(pixels, filter_types, prev_row)
    for row_above, row in compress(
        pairwise([prev_row, *pixels]), (filter_types == _UP).tolist()
    ):
        row += row_above
    return pixels


def _unfilter_by_diagonals(
    residuals: np.ndarray, filter_types: np.ndarray, prev_row: np.ndarray | int
) -> np.ndarray:
    """Reverse PNG filters one anti-diagonal at a time, since a pixel depends only on those above and to its left."""
    height, width = residuals.shape
    padded = np.zeros((height + 1, width + 1), np.int16)
    padded[0, 1:], padded[1:, 1:] = prev_row, residuals
    flat = padded.ravel()
    masks = [
        (filter_types == filter_type).astype(np.int16)
        for filter_type in (_UP, _AVERAGE, _PAETH)
    ]
    for diagonal in range(height + width - 1):
        start_row, end_row = max(diagonal - width + 1, 0), min(diagonal + 1, height)
        starts = (
            diagonal + start_row * width + shift
            for shift in (0, 1, width + 1, width + 2)
        )
        up_left, up, left, current = (
            flat[start::width][: end_row - start_row] for start in starts
        )
        left_error = abs(up - up_left)
        up_error = abs(left - up_left)
        up_left_error = abs(left + up - 2 * up_left)
        paeth_predictor = np.where(up_error <= up_left_error, up, up_left)
        paeth_predictor = np.where(
            left_error <= np.minimum(up_error, up_left_error), left, paeth_predictor
        )
        is_up, is_average, is_paeth = (mask[start_row:end_row] for mask in masks)
        current[:] = (
            current
            + is_up * up
            + is_average * (left + up >> 1)
            + is_paeth * paeth_predictor
        ) & 0xFF
    return padded[1:, 1:].astype(np.uint8)
