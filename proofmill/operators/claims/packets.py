"""Validate a claim's photos and forms to decide whether its packet is usable as model input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from proofmill.functions.sql import all_matches, evaluate_once, exprs, quoted
from proofmill.functions.text import blank, trim_whitespace
from proofmill.kernels.pixels import Decoder, decode_grey
from proofmill.operators.claims import TRUSTED_BUCKET
from proofmill.operators.claims.materials import (
    select_referenced_objects,
    join_object_metadata,
    validate_locators,
)
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.inference.forms import FORM_LABELS, extract_form_fields
from proofmill.operators.inference.ocr import ocr_documents
from proofmill.operators.inference.prompts import build_assessment_prompt
from proofmill.operators.photos import UsabilityRules, photo_usability
from proofmill.scratch import materialize

PACKET_COUNTS = {
    "material_count": "true",
    "unsupported_material_count": "kind = 'unsupported'",
    "invalid_material_count": "kind != 'unsupported' AND NOT locator_valid",
    "required_photo_count": "kind = 'photo'",
    "required_document_count": "kind = 'document'",
    "available_photo_count": "kind = 'photo' AND available",
    "available_document_count": "kind = 'document' AND available",
    "readable_photo_count": "readable",
    "usable_photo_count": "photo_usable",
    "usable_document_count": "document_usable",
}


@dataclass(frozen=True)
class PacketRules:
    """Validation rules for a claim packet: the trusted bucket and the photo and form requirements."""

    bucket: str = TRUSTED_BUCKET
    photos: UsabilityRules = UsabilityRules()
    required_fields: tuple[str, ...] = tuple(FORM_LABELS)
    min_ocr_confidence: float = 0.70


def validate_documents(
    materials: DataFrame, ocr_lines: DataFrame, rules: PacketRules = PacketRules()
) -> DataFrame:
    """Add form fields, `failure_reasons` and `document_usable` to materials joined with object metadata.

    Only available documents can be usable. Scans with no OCR lines are marked unreadable.
    """
    forms = extract_form_fields(
        ocr_documents(ocr_lines.filter(f"bucket = {quoted(rules.bucket)}"))
    ).selectExpr(
        "object_key AS form_key",
        "status AS ocr_status",
        "mean_confidence AS ocr_confidence",
        *FORM_LABELS,
    )
    failure_reasons = all_matches(
        {
            "ocr_unreadable": "ocr_status != 'success'",
            "ocr_confidence_below_threshold": f"ocr_confidence < {rules.min_ocr_confidence}D",
            "required_fields_missing": "size(missing_fields) > 0",
            "claim_number_mismatch": f"NOT ({blank('claim_number')} OR claim_number_matches)",
        }
    )
    keyed_materials = materials.selectExpr(
        "*", "if(kind = 'document' AND available, object_key, NULL) AS form_key"
    )
    ocr_defaults = {
        "ocr_status": "unreadable",
        "ocr_confidence": 0.0,
        **dict.fromkeys(FORM_LABELS, ""),
    }
    validated = evaluate_once(
        skew_safe_join(keyed_materials, forms, "form_key").fillna(ocr_defaults),
        missing_fields=all_matches(
            {name: blank(name) for name in rules.required_fields}
        ),
        claim_number_matches=f"{trim_whitespace('claim_number')} = claim_id",
        failure_reasons=failure_reasons,
    )
    return validated.selectExpr("*", "size(failure_reasons) = 0 AS document_usable")


def material_facts(
    claims: DataFrame,
    objects: DataFrame,
    ocr_lines: DataFrame,
    rules: PacketRules = PacketRules(),
    decoder: Decoder = decode_grey,
) -> DataFrame:
    """Return one row per claim with counts, the primary photo and form, usable `photos` and `model_input_usable`.

    A packet is usable when it has at least one photo and one document, and every material is valid,
    available and usable. Each photo is decoded once, without shuffling its bytes.
    """
    locators = materialize(validate_locators(claims, rules.bucket), "locators")
    images = select_referenced_objects(objects, locators, rules.bucket).selectExpr(
        "object_key",
        "sha256",
        "if(endswith(object_key, '.jpg'), content, NULL) AS content",
    )
    materials = join_object_metadata(
        locators, photo_usability(images, rules.photos, decoder)
    )
    file_columns = "file_order, file_id, object_key, object_sha256 AS sha256"
    photo_struct = f"""struct({file_columns},
        struct(readable, brightness, contrast, sharpness, quality_score, quality_reasons, photo_usable) AS quality)"""
    document_struct = f"""struct({file_columns}, struct({', '.join(FORM_LABELS)}) AS fields,
        struct(ocr_confidence, missing_fields, claim_number_matches, failure_reasons, document_usable) AS quality)"""
    photo_score_expr = (
        "if(kind = 'photo' AND locator_valid, coalesce(quality_score, 0), NULL)"
    )
    claim_summaries = (
        validate_documents(materials, ocr_lines, rules)
        .groupBy("claim_id")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in PACKET_COUNTS.items()
                ),
                f"max({photo_score_expr}) AS best_photo_quality_score",
                f"min(if(kind = 'photo' AND available, {photo_struct}, NULL)) AS primary_photo",
                f"min(if(kind = 'document' AND available, {document_struct}, NULL)) AS primary_document",
                f"sort_array(collect_list(if(photo_usable, {photo_struct}, NULL))) AS photos",
            )
        )
    )
    return (
        claims.select("claim_id", "description")
        .join(claim_summaries, "claim_id", "left")
        .fillna(0, list(PACKET_COUNTS))
        .selectExpr(
            "*",
            "primary_photo.file_id AS primary_photo_file_id",
            "primary_document.file_id AS primary_document_file_id",
            """usable_photo_count > 0 AND usable_document_count > 0
               AND usable_photo_count + usable_document_count = material_count AS model_input_usable""",
        )
    )


def build_photo_requests(facts: DataFrame) -> DataFrame:
    """Build one model request per photo in each usable packet, including the hash of the validated bytes."""
    photos = facts.filter("model_input_usable").selectExpr(
        "claim_id", f"{trim_whitespace('description')} AS text", "inline(photos)"
    )
    return photos.selectExpr(
        "claim_id",
        "file_id",
        "file_order",
        "object_key",
        "sha256 AS photo_sha256",
        "quality.quality_score",
        "text AS description",
        f"{build_assessment_prompt('text', 'quality')} AS prompt_text",
    )
