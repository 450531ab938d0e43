"""Compute integer sums over greyscale pixels, from which Spark derives image metrics."""

import io
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from proofmill.errors import MissingDecoderError
from proofmill.kernels import image_files

Decoder = Callable[[bytes, bool], np.ndarray]
"""Decodes file bytes into a 2-D uint8 greyscale array, or raises ValueError with the failure reason.

The flag controls whether the EXIF orientation is applied.
"""

# Small enough for a strip to fit in the CPU cache and for its sums not to overflow narrow integer types.
_STRIP_ROWS = 128

_SUM_COUNTS = {"grey": 2, "laplacian": 2, "steps": 2, "cells": 64}
PIXEL_STATS_TYPE = pa.struct(
    {"decode_error": pa.string(), "width": pa.int64(), "height": pa.int64()}
    | dict.fromkeys(_SUM_COUNTS, pa.list_(pa.int64()))
)


def decode_grey(content: bytes, upright: bool = False) -> np.ndarray:
    """Decode an image to greyscale, reading 8-bit greyscale PNG directly and other formats with Pillow.

    Raises MissingDecoderError for a well-formed image if Pillow is missing or rejects its size. This fails the job,
    because it is an environment problem rather than bad data.
    """
    if image_files.is_grey_png(content):
        return np.concatenate(list(image_files.grey_png_strips(content)))
    try:
        from PIL import Image, ImageOps
    except ImportError:
        if image_files.is_well_formed(content):
            raise MissingDecoderError(
                "install Pillow, or pass a decoder, for images other than grey PNG"
            ) from None
        raise ValueError("the file is truncated or no image") from None
    try:
        image = Image.open(io.BytesIO(content))
        return np.asarray(
            (ImageOps.exif_transpose(image) if upright else image).convert("L")
        )
    except Image.DecompressionBombError as error:
        raise MissingDecoderError(
            f"pass a decoder that accepts larger images: {error}"
        ) from error
    except (OSError, SyntaxError) as error:
        raise ValueError(str(error)) from error


def read_strips(
    content: bytes, decoder: Decoder, upright: bool
) -> tuple[tuple[int, int], Iterator[np.ndarray]]:
    """Return an image's (height, width) and an iterator of row strips. The default decoder streams greyscale PNGs."""
    if decoder is decode_grey and image_files.is_grey_png(content):
        shape, chunks = image_files.png_shape(content), image_files.grey_png_strips(
            content
        )
    else:
        shape, chunks = (image := decoder(content, upright)).shape, [image]
    return shape, (
        chunk[top : top + _STRIP_ROWS]
        for chunk in chunks
        for top in range(0, len(chunk), _STRIP_ROWS)
    )


def _moments(values: np.ndarray) -> list[int]:
    total = int(values.sum(axis=0, dtype=values.dtype).sum())
    return [total, int(np.square(values, out=values).sum(axis=0, dtype=np.int32).sum())]


def _laplacian_moments(rows: np.ndarray) -> list[int]:
    """Return the sum and sum of squares of the Laplacian over interior pixels.

    Filtering the flattened array is faster than filtering row by row. The border columns are zeroed afterwards.
    """
    if min(rows.shape) < 3:
        return [0, 0]
    pixels = rows.ravel().astype(np.int16)
    width = rows.shape[1]
    response = pixels[width:-width] * -4
    for start in (0, width - 1, width + 1, 2 * width):
        response += pixels[start : start + len(response)]
    response = response.reshape(-1, width)
    response[:, :: width - 1] = 0
    # The unsquared sum telescopes: interior terms cancel, leaving only the differences at the border.
    total = sum(
        int((view[0] - view[1] + view[-1] - view[-2]).sum())
        for view in (
            pixels.reshape(rows.shape)[:, 1:-1],
            pixels.reshape(rows.shape)[1:-1].T,
        )
    )
    squares = response.astype(np.int32)
    return [
        total,
        int(np.square(squares, out=squares).sum(axis=0, dtype=np.int32).sum()),
    ]


def _sum_abs_diff(a: np.ndarray, b: np.ndarray) -> int:
    return int((np.maximum(a, b) - np.minimum(a, b)).sum(axis=0, dtype=np.uint16).sum())


def _accumulate_cell_sums(
    cell_sums: np.ndarray, strip: np.ndarray, top: int, shape: tuple[int, int]
) -> None:
    row_bounds, column_bounds = (
        [-(-i * size // 8) for i in range(9)] for size in shape
    )
    for grid_row, (start, end) in enumerate(pairwise(row_bounds)):
        if top < end and start < top + len(strip):
            column_sums = strip[max(start - top, 0) : end - top].sum(
                axis=0, dtype=np.uint16
            )
            cell_sums[grid_row] += np.add.reduceat(
                column_sums, column_bounds[:-1], dtype=np.int64
            )


def _sums(
    shape: tuple[int, int], strips: Iterator[np.ndarray], wanted: Sequence[str]
) -> dict:
    sums = {
        name: np.zeros(_SUM_COUNTS[name], np.int64)
        for name in wanted
        if name != "cells" or min(shape) >= 8
    }
    window, top = np.empty((0, shape[1]), np.uint8), 0
    for strip in strips:
        window = np.concatenate((window[-2:], strip))
        if "grey" in sums:
            sums["grey"] += _moments(strip.astype(np.uint16))
        if "laplacian" in sums:
            sums["laplacian"] += _laplacian_moments(window)
        if "steps" in sums:
            rows = window[-len(strip) - 1 :]
            sums["steps"] += [
                _sum_abs_diff(rows[1:], rows[:-1]),
                _sum_abs_diff(strip[:, 1:], strip[:, :-1]),
            ]
        if "cells" in sums:
            _accumulate_cell_sums(sums["cells"].reshape(8, 8), strip, top, shape)
        top += len(strip)
    return {"height": shape[0], "width": shape[1], **sums}


def sum_pixels(
    contents: pa.Array, wanted: Sequence[str], decoder: Decoder, upright: bool
) -> pa.StructArray:
    """Return each image's dimensions and the sums listed in `wanted`, or its `decode_error`.

    `grey` and `laplacian` each hold a sum and a sum of squares. `steps` holds the sums of absolute differences between
    vertically and horizontally adjacent pixels. `cells` holds the sums over an 8x8 grid, if the image is at least 8x8.
    """

    def try_compute_sums(content: bytes | None) -> dict | None:
        try:
            return (
                None
                if content is None
                else _sums(*read_strips(content, decoder, upright), wanted)
            )
        except ValueError as error:
            return {"decode_error": str(error)}

    return pa.array(
        (try_compute_sums(content.as_py()) for content in contents), PIXEL_STATS_TYPE
    )
