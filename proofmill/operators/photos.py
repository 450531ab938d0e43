"""Photo metrics and the two rule sets that score them.

`photo_quality` flags photos for manual review. `photo_usability` checks whether a photo is suitable
for the damage model. They intentionally use different metrics and thresholds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from proofmill.functions.arrow import kernel_column
from proofmill.functions.sql import all_matches, evaluate_once, exprs, let, struct_of
from proofmill.kernels.pixels import PIXEL_STATS_TYPE, Decoder, decode_grey, sum_pixels
from proofmill.operators.distribution import repartition_expensive_scan

# Quality score penalty for each issue, as exact decimals.
QUALITY_PENALTIES = {
    "decode_error": "1.00",
    "too_dark": "0.25",
    "too_bright": "0.25",
    "low_contrast": "0.25",
    "blurry": "0.35",
    "low_resolution": "0.15",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for flagging a photo for manual review. Greyscale values range from 0 to 255."""

    min_brightness: float = 45
    max_brightness: float = 230
    min_contrast: float = 28
    min_blur_score: float = 60
    min_side: int = 400
    min_score: float = 0.6


@dataclass(frozen=True)
class UsabilityRules:
    """Thresholds for accepting a photo as model input. Brightness ranges from 0 to 1."""

    min_width: int = 640
    min_height: int = 480
    min_brightness: float = 0.10
    max_brightness: float = 0.95
    min_contrast: float = 10
    min_sharpness: float = 1.5
    min_score: float = 0.40


def _variance(moments: str, count: str) -> str:
    """Build SQL for the variance from a sum and a sum of squares.

    The integer part is exact, so rounding cannot shift a value that lies exactly on a threshold.
    """
    total, sum_squares, n = (
        f"CAST({value} AS DECIMAL(18))"
        for value in (f"{moments}[0]", f"{moments}[1]", count)
    )
    numerator = f"({n} * {sum_squares} - {total} * {total})"
    return f"({numerator} div ({n} * {n}) + double({numerator} % ({n} * {n})) / double({n} * {n}))"


def _average_hash() -> str:
    """Build SQL for the average hash: one bit per cell, set if its mean is at least the mean of all cell means.

    Each cell side is s or s + 1, so multiplying a cell's sum by the complementary lengths gives a common denominator.
    """

    def complementary_length(size: str, index: str) -> str:
        return f"(2 * ({size} div 8) + 1 - (({index} + 1) * {size} + 7) div 8 + ({index} * {size} + 7) div 8)"

    weight = f"{complementary_length('sums.height', '(at div 8)')} * {complementary_length('sums.width', '(at % 8)')}"
    means = (
        f"transform(sums.cells, (cell, at) -> CAST(cell AS DECIMAL(38)) * ({weight}))"
    )
    total = "aggregate(means, CAST(0 AS DECIMAL(38)), (so_far, more) -> so_far + more)"
    bits = let(
        "total",
        total,
        "array_join(transform(means, own -> if(64 * own >= total, '1', '0')), '')",
    )
    return f"lower(lpad(conv({let('means', means, bits)}, 2, 16), 16, '0'))"


_PIXEL_COUNT = "sums.width * sums.height"

# Metric name -> (required kernel sums, SQL expression that computes the metric).
_METRICS = {
    "mean": ("grey", f"sums.grey[0] / ({_PIXEL_COUNT})"),
    "deviation": ("grey", f"sqrt({_variance('sums.grey', _PIXEL_COUNT)})"),
    "blur_score": (
        "laplacian",
        _variance(
            "sums.laplacian", "greatest((sums.width - 2) * (sums.height - 2), 1)"
        ),
    ),
    "sharpness": (
        "steps",
        f"""(sums.steps[0] / greatest({_PIXEL_COUNT} - sums.width, 1)
            + sums.steps[1] / greatest({_PIXEL_COUNT} - sums.height, 1)) / 2""",
    ),
    "perceptual_hash": ("cells", _average_hash()),
}


def _with_image_metrics(
    images: DataFrame, decoder: Decoder, *metric_names: str, upright: bool
) -> DataFrame:
    """Replace `content` with an `image` struct holding the dimensions or `decode_error`, and the requested metrics."""
    required_sums = sorted({_METRICS[name][0] for name in metric_names})
    sums = kernel_column(
        sum_pixels,
        PIXEL_STATS_TYPE,
        "content",
        wanted=required_sums,
        decoder=decoder,
        upright=upright,
    )
    fields = {name: f"sums.{name}" for name in ("decode_error", "width", "height")}
    image = struct_of(**fields, **{name: _METRICS[name][1] for name in metric_names})
    repartitioned = repartition_expensive_scan(images, "content", "object_key")
    return evaluate_once(repartitioned.withColumn("sums", sums), image=image).drop(
        "content", "sums"
    )


def photo_hashes(images: DataFrame, decoder: Decoder = decode_grey) -> DataFrame:
    """Replace `content` with `decode_ok` and `perceptual_hash`, the inexpensive subset of `photo_metrics`."""
    hashed = _with_image_metrics(images, decoder, "perceptual_hash", upright=True)
    return hashed.selectExpr(
        "* EXCEPT (image)",
        "image.width IS NOT NULL AS decode_ok",
        "image.perceptual_hash",
    )


def photo_metrics(images: DataFrame, decoder: Decoder = decode_grey) -> DataFrame:
    """Replace `content` with the image's dimensions, brightness, contrast, blur score and perceptual hash."""
    return _with_image_metrics(
        images,
        decoder,
        "mean",
        "deviation",
        "blur_score",
        "perceptual_hash",
        upright=True,
    ).selectExpr(
        "* EXCEPT (image)",
        "image.width IS NOT NULL AS decode_ok",
        "coalesce(image.width, 0) AS image_width",
        "coalesce(image.height, 0) AS image_height",
        "image.width / image.height AS aspect_ratio",
        "image.width * image.height / 1e6 AS megapixels",
        "image.mean AS brightness_mean",
        "image.deviation AS brightness_std",
        "image.blur_score",
        "image.perceptual_hash",
        "image.decode_error",
    )


def _quality_expressions(rules: QualityRules) -> dict[str, str]:
    issues = {
        "decode_error": "NOT decode_ok",
        "too_dark": f"brightness_mean < {rules.min_brightness}",
        "too_bright": f"brightness_mean > {rules.max_brightness}",
        "low_contrast": f"brightness_std < {rules.min_contrast}",
        "blurry": f"blur_score < {rules.min_blur_score}",
        "low_resolution": f"decode_ok AND least(image_width, image_height) < {rules.min_side}",
    }
    penalties = " - ".join(
        f"if({issues[name]}, {penalty}, 0)"
        for name, penalty in QUALITY_PENALTIES.items()
    )
    score = f"double(greatest(1 - {penalties}, 0))"
    flags = all_matches(issues)
    needs_review = f"size({flags}) > 0 OR {score} < {rules.min_score}"
    return {"quality_score": score, "issue_flags": flags, "needs_review": needs_review}


def photo_quality(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `issue_flags`, the `quality_score` after penalties, and `needs_review`."""
    return metrics.selectExpr(
        "*",
        *(f"{expr} AS {name}" for name, expr in _quality_expressions(rules).items()),
    )


def quality_function_sql(rules: QualityRules = QualityRules()) -> str:
    """Return the `photo_quality` rules as a SQL function definition, which Spark inlines into calling queries."""
    return (
        "(decode_ok BOOLEAN, image_width BIGINT, image_height BIGINT, "
        "brightness_mean DOUBLE, brightness_std DOUBLE, blur_score DOUBLE) "
        "RETURNS STRUCT<quality_score: DOUBLE, issue_flags: ARRAY<STRING>, needs_review: BOOLEAN> "
        f"RETURN {struct_of(**_quality_expressions(rules))}"
    )


def quality_summary(quality: DataFrame) -> DataFrame:
    """Return one row with the photo count, the score range and the number of photos that need review."""
    return quality.agg(
        *exprs(
            "count(*) AS photos",
            "min(quality_score) AS min_quality_score",
            "max(quality_score) AS max_quality_score",
            "count_if(needs_review) AS photos_needing_review",
        )
    )


def photo_usability(
    images: DataFrame,
    rules: UsabilityRules = UsabilityRules(),
    decoder: Decoder = decode_grey,
) -> DataFrame:
    """Replace `content` with the image's metrics, `quality_reasons` and `photo_usable`.

    The score is the mean of resolution, exposure, contrast and detail, each scaled to at most 1.
    Rules are evaluated on unrounded values.
    """
    score = """(least(1, width / 1280, height / 960) + (1 - 2 * abs(mean / 255 - 0.5D))
        + least(1, deviation / 40) + least(1, sharpness / 8)) / 4"""
    reasons = all_matches(
        {
            "image_decode_failed": "width IS NULL",
            "resolution_too_low": f"width < {rules.min_width} OR height < {rules.min_height}",
            "too_dark": f"mean / 255 < {rules.min_brightness}",
            "too_bright": f"mean / 255 > {rules.max_brightness}",
            "low_contrast": f"deviation < {rules.min_contrast}",
            "low_detail": f"sharpness < {rules.min_sharpness}",
            "quality_score_below_threshold": f"{score} < {rules.min_score}",
        }
    )
    return (
        _with_image_metrics(
            images, decoder, "mean", "deviation", "sharpness", upright=False
        )
        .select("*", "image.*")
        .selectExpr(
            *(column for column in images.columns if column != "content"),
            "width IS NOT NULL AS readable",
            "round(mean / 255, 4) AS brightness",
            "round(deviation, 4) AS contrast",
            "round(sharpness, 4) AS sharpness",
            f"coalesce(round({score}, 4), 0) AS quality_score",
            f"{reasons} AS quality_reasons",
            "size(quality_reasons) = 0 AS photo_usable",
        )
    )
