"""Score assets with modality-specific quality rules and decide which can be released."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.functions.arrow import kernel_column
from proofmill.functions.json_values import extract_string_fields
from proofmill.functions.sql import all_matches, evaluate_once, exprs, quoted, struct_of
from proofmill.functions.text import (
    ascii_word_count,
    blank,
    normalize_whitespace,
    parse_decimal,
    trim_whitespace,
)
from proofmill.kernels.media_headers import MEDIA_HEADER_TYPE, read_media_headers

_LINE_BREAK = r"\r\n|[\n\r\x0B\f\x1C-\x1E\x85\x{2028}\x{2029}]"
_SVG_LENGTH = r"(?U)\A\s*([0-9]+)(?:\.[0-9]+)?(?:px)?\s*\z"


@dataclass(frozen=True)
class ReleasePolicy:
    """Quality thresholds an asset must meet to be released."""

    min_quality_score: float = 0.8
    min_text_tokens: int = 4
    min_image_side: int = 512
    min_audio_seconds: float = 0.005
    missing_license_penalty: float = 0.25


def _with_text(assets_df: DataFrame) -> DataFrame:
    """Add the text content, token and line counts, and language. Image and audio assets use their caption as text."""
    decoded = "make_valid_utf8(string(payload))"
    return assets_df.selectExpr(
        "*",
        f"""CASE modality WHEN 'document' THEN {trim_whitespace(decoded)} WHEN 'text' THEN {normalize_whitespace(decoded)}
            ELSE coalesce(text, '') END AS content_text""",
        f"{ascii_word_count('content_text')} AS token_count",
        f"if(content_text = '', 0L, regexp_count(content_text, {quoted(_LINE_BREAK)}) + 1L) AS line_count",
        f"{extract_string_fields('metadata_json', ['language'], 'unknown')}.language AS language",
    )


def _with_media_metrics(assets_df: DataFrame) -> DataFrame:
    """Add image dimensions, audio sample rate and duration from the media headers.

    If an SVG omits its width or height, any missing or zero dimension falls back to its viewBox.
    """
    is_media = (
        "modality = 'audio' OR (modality = 'image' AND mime_type = 'image/svg+xml')"
    )
    header = kernel_column(
        read_media_headers,
        MEDIA_HEADER_TYPE,
        f"struct(modality, if({is_media}, payload, NULL) AS payload)",
    )

    def parse_dimension(dimension: str) -> str:
        return f"try_cast(regexp_extract(header.{dimension}, {quoted(_SVG_LENGTH)}, 1) AS BIGINT) AS stated_{dimension}"

    def resolve_dimension(dimension: str, view_box_idx: int) -> str:
        view_box_size = f"try_cast(get(box, {view_box_idx}) AS BIGINT)"
        return f"if(use_box AND coalesce(stated_{dimension}, 0) = 0, {view_box_size}, stated_{dimension}) AS {dimension}"

    return assets_df.withColumn("header", header).selectExpr(
        "*",
        parse_dimension("width"),
        parse_dimension("height"),
        rf"transform(regexp_extract_all(header.view_box, r'(?U)[^,\s]+', 0), part -> {parse_decimal('part')}) AS box",
        """(stated_width IS NULL OR stated_height IS NULL)
           AND size(box) = 4 AND get(box, 2) IS NOT NULL AND get(box, 3) IS NOT NULL AS use_box""",
        resolve_dimension("width", 2),
        resolve_dimension("height", 3),
        "if(header.sample_rate > 0 AND header.frame_bytes > 0, header.sample_rate, NULL) AS sample_rate",
        "if(sample_rate IS NULL, NULL, (header.data_bytes div header.frame_bytes) / sample_rate) AS seconds",
        "round(seconds, 4) AS duration_seconds",
    )


def profile_assets(
    assets_df: DataFrame, policy: ReleasePolicy = ReleasePolicy()
) -> DataFrame:
    """Profile usable assets of all modalities in one pass, adding `risk_flags` and `quality_score`.

    Invalid content is flagged rather than failing the job. Only SVG images and PCM WAV audio are supported.
    """
    flags = all_matches(
        {
            "invalid_utf8": "modality IN ('document', 'text') AND NOT is_valid_utf8(string(payload))",
            "empty_document": "modality = 'document' AND content_text = ''",
            "text_too_short": f"modality = 'text' AND token_count < {policy.min_text_tokens}",
            "invalid_image": "modality = 'image' AND header IS NULL",
            "missing_dimensions": "modality = 'image' AND header IS NOT NULL AND NOT sized",
            "low_resolution": f"modality = 'image' AND sized AND least(width, height) < {policy.min_image_side}",
            "invalid_audio": "modality = 'audio' AND seconds IS NULL",
            "audio_too_short": f"modality = 'audio' AND seconds < {policy.min_audio_seconds}D",
        }
    )
    return _with_text(_with_media_metrics(assets_df)).selectExpr(
        "*",
        "coalesce(width != 0 AND height != 0, false) AS sized",
        f"{flags} AS risk_flags",
        """double(CASE modality WHEN 'document' THEN if(content_text = '', 0, 1)
           WHEN 'text' THEN 1 - 0.4 * size(risk_flags) ELSE 1 - 0.5 * size(risk_flags) END) AS quality_score""",
    )


def profile_modality(
    assets_df: DataFrame, modality: str, policy: ReleasePolicy = ReleasePolicy()
) -> DataFrame:
    """Profile a single modality. Making the column a literal lets Spark optimize away the other modalities' branches."""
    modality_df = assets_df.filter(f"modality = {quoted(modality)}").withColumn(
        "modality", F.lit(modality)
    )
    return profile_assets(modality_df, policy)


def feature_records(
    assets_df: DataFrame,
    policy: ReleasePolicy = ReleasePolicy(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one typed feature record per asset, including the license check and release `decision`.

    Columns listed in `carry` are passed through to the output.
    """
    is_unlicensed = blank("license_id")
    quality_result = struct_of(
        score=f"round(greatest(quality_score - if({is_unlicensed}, {policy.missing_license_penalty}D, 0), 0), 3)",
        flags=f"if({is_unlicensed}, array_append(risk_flags, 'missing_license'), risk_flags)",
    )
    modality_features = struct_of(
        line_count="if(modality = 'document', line_count, NULL)",
        language="if(modality = 'text', language, NULL)",
    )
    is_accepted = (
        f"size(verdict.flags) = 0 AND verdict.score >= {policy.min_quality_score}D"
    )
    return evaluate_once(
        profile_assets(assets_df, policy), verdict=quality_result
    ).selectExpr(
        "record_id",
        "modality",
        "source_uri",
        "coalesce(license_id, '') AS license_id",
        "split",
        "mime_type",
        "content_text",
        "content_sha256",
        "byte_size",
        "token_count",
        "verdict.score AS quality_score",
        f"if({is_accepted}, 'accepted', 'rejected') AS decision",
        "verdict.flags AS risk_flags",
        "struct(width, height, duration_seconds, sample_rate) AS media_metrics",
        f"to_json({modality_features}) AS feature_json",
        "metadata_json",
        *carry,
    )


def modality_summary(features_df: DataFrame) -> DataFrame:
    """Aggregate volume, mean quality and acceptance counts per modality. The mean uses decimals for exact rounding."""
    return features_df.groupBy("modality").agg(
        *exprs(
            "count(*) AS records",
            "sum(byte_size) AS total_bytes",
            "double(round(avg(CAST(quality_score AS DECIMAL(14, 13))), 3)) AS avg_quality_score",
            "count_if(decision = 'accepted') AS accepted",
            "count_if(decision = 'rejected') AS rejected",
        )
    )
