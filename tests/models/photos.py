"""Reference model of photo quality metrics, computed in floating point over all pixels."""

import struct
import zlib
from fractions import Fraction
from functools import cache

import numpy as np

from tests.models.common import bucket, round_half_up, true_condition_names


def _decode_pixels(content):
    """Decode a grayscale PNG. Supports only the row filters used by the stored test photos: None, Sub and Up."""
    if not content.startswith(b"\x89PNG") or content[-8:-4] != b"IEND":
        return None
    offset, compressed = 8, b""
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        compressed += content[offset + 8 : offset + 8 + length] * (
            chunk_type == b"IDAT"
        )
        offset += length + 12
    width, height = struct.unpack_from(">II", content, 16)
    rows = [np.zeros(width, int)]
    for scanline in (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        .reshape(height, -1)
        .astype(int)
    ):
        rows.append(
            (scanline[1:], scanline[1:].cumsum(), scanline[1:] + rows[-1])[scanline[0]]
            % 256
        )
    return np.array(rows[1:])


def _hash(pixels):
    row_bins, column_bins = (np.arange(size) * 8 // size for size in pixels.shape)
    cells = [
        pixels[row_bins == row][:, column_bins == column]
        for row in range(8)
        for column in range(8)
    ]
    cell_means = [Fraction(int(cell.sum()), cell.size) for cell in cells]
    overall_mean = sum(cell_means) / 64
    return f"{int(''.join('01'[mean >= overall_mean] for mean in cell_means), 2):016x}"


@cache
def quality(content):
    pixels = _decode_pixels(content)
    if pixels is None:
        null_metrics = dict.fromkeys(
            "aspect_ratio megapixels brightness_mean brightness_std blur_score perceptual_hash".split()
        )
        failure_fields = dict(
            issue_flags=["decode_error"], quality_score=0.0, needs_review=True
        )
        return (
            null_metrics
            | failure_fields
            | dict(decode_ok=False, image_width=0, image_height=0)
        )
    height, width = pixels.shape
    laplacian = np.diff(pixels, 2, axis=0)[:, 1:-1] + np.diff(pixels, 2, axis=1)[1:-1]
    mean = float(pixels.mean())
    stddev = float(pixels.std())
    blur_score = float(laplacian.var()) if laplacian.size else 0.0
    flags = true_condition_names(
        too_dark=mean < 45,
        too_bright=mean > 230,
        low_contrast=stddev < 28,
        blurry=blur_score < 60,
        low_resolution=min(pixels.shape) < 400,
    )
    score = (
        100 - sum(dict(blurry=35, low_resolution=15).get(flag, 25) for flag in flags)
    ) / 100
    return (
        dict(
            decode_ok=True,
            image_width=width,
            image_height=height,
            aspect_ratio=width / height,
            megapixels=pixels.size / 1e6,
        )
        | dict(brightness_mean=mean, brightness_std=stddev, blur_score=blur_score)
        | dict(perceptual_hash=_hash(pixels) if min(pixels.shape) >= 8 else None)
        | dict(issue_flags=flags, quality_score=score, needs_review=bool(flags))
    )


@cache
def usability(content):
    pixels = _decode_pixels(content)
    if pixels is None:
        failure_fields = dict(
            readable=False,
            quality_score=0.0,
            quality_reasons=["image_decode_failed"],
            photo_usable=False,
        )
        return dict.fromkeys(("brightness", "contrast", "sharpness")) | failure_fields
    height, width = pixels.shape
    brightness = float(pixels.mean()) / 255
    contrast = float(pixels.std())
    sharpness = (
        sum(
            float(np.abs(np.diff(pixels, axis=axis)).mean())
            for axis in (0, 1)
            if pixels.shape[axis] > 1
        )
        / 2
    )
    score = (
        min(1, width / 1280, height / 960)
        + (1 - 2 * abs(brightness - 0.5))
        + min(1, contrast / 40)
        + min(1, sharpness / 8)
    ) / 4
    reasons = true_condition_names(
        resolution_too_low=width < 640 or height < 480,
        too_dark=brightness < 0.10,
        too_bright=brightness > 0.95,
        low_contrast=contrast < 10,
        low_detail=sharpness < 1.5,
        quality_score_below_threshold=score < 0.40,
    )
    metrics = dict(
        brightness=brightness,
        contrast=contrast,
        sharpness=sharpness,
        quality_score=score,
    )
    return {name: round_half_up(value, 4) for name, value in metrics.items()} | dict(
        readable=True, quality_reasons=reasons, photo_usable=not reasons
    )


def _evaluate_stored_photos(folder, evaluate):
    return [
        dict(object_key=key) | evaluate(content)
        for key, content in bucket(folder, "claim-files").items()
        if key.endswith(".jpg")
    ]


def photo_metrics(folder):
    return _evaluate_stored_photos(folder, quality)


photo_quality = photo_metrics


def photo_quality_summary(folder):
    scores = [row["quality_score"] for row in photo_quality(folder)]
    return [
        dict(
            photos=len(scores),
            min_quality_score=min(scores, default=None),
            max_quality_score=max(scores, default=None),
        )
        | dict(
            photos_needing_review=sum(
                row["needs_review"] for row in photo_quality(folder)
            )
        )
    ]


def photo_usability(folder):
    return _evaluate_stored_photos(folder, usability)
