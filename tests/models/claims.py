"""Pure-Python reference models for claim packets and dispositions, computed per claim."""

import json
import re
from decimal import Decimal
from functools import cache

from tests.models import inference
from tests.models.common import (
    blank,
    bucket,
    group_rows_by,
    round_half_up,
    true_condition_names,
    is_number,
    parse_strict_json,
    sha256,
    table,
    trim,
)
from tests.models.photos import usability


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def _parse_order(value):
    if is_number(value) or (isinstance(value, str) and re.fullmatch("[0-9]+", value)):
        return (
            order
            if -(2**31) <= (order := int(round_half_up(float(value), 0))) < 2**31
            else None
        )
    return None


@cache
def claim_materials(folder):
    rows = []
    for claim in table(folder, "claims"):
        elements = parse_strict_json(claim["materials_json"])
        for index, element in enumerate(elements if isinstance(elements, list) else []):
            get_field = element.get if isinstance(element, dict) else {}.get
            text_fields = {
                name: as_text(get_field(name))
                for name in "file_id role media_type bucket object_key annotation_key".split()
            }
            rows.append(
                claim
                | text_fields
                | dict(
                    material_index=index,
                    file_order=_parse_order(get_field("file_order")),
                )
            )
    return rows


@cache
def material_locators(folder):
    supported_kinds = {
        ("damage_photo", "image/jpeg"): "photo",
        ("supporting_document", "image/png"): "document",
    }
    rows = []
    for claim_id, materials in group_rows_by(
        claim_materials(folder), "claim_id"
    ).items():
        for row in materials:
            kind = supported_kinds.get((row["role"], row["media_type"]), "unsupported")
            duplicate_flags = {
                f"duplicate_{name}": row[name] is not None
                and sum(other[name] == row[name] for other in materials) > 1
                for name in ("file_id", "file_order")
            }
            expected_key = f"claims/{claim_id}/{kind}s/{row['file_id']}.{'jpg' if kind == 'photo' else 'png'}"
            has_valid_ids = (
                not blank(row["file_id"])
                and (row["file_order"] or 0) > 0
                and not any(duplicate_flags.values())
            )
            is_valid = (
                kind != "unsupported"
                and has_valid_ids
                and (row["bucket"], row["object_key"]) == ("claim-files", expected_key)
            )
            content = (
                bucket(folder, "claim-files").get(expected_key) if is_valid else None
            )
            object_fields = dict(
                content=content,
                available=content is not None,
                object_sha256=sha256(content),
            )
            rows.append(
                row
                | duplicate_flags
                | object_fields
                | dict(kind=kind, locator_valid=is_valid)
            )
    return rows


def _group_by_claim(folder, rows):
    rows_by_claim = group_rows_by(rows, "claim_id")
    return [
        (claim, rows_by_claim[claim["claim_id"]]) for claim in table(folder, "claims")
    ]


def stream_claim_intake(folder):
    rows = []
    for claim, materials in _group_by_claim(folder, material_locators(folder)):
        available_kinds = [row["kind"] for row in materials if row["available"]]
        invalid_count = sum(not row["locator_valid"] for row in materials)
        is_complete = (
            len(available_kinds) == len(materials) and len(set(available_kinds)) == 2
        )
        rows.append(
            claim
            | dict(
                material_count=len(materials),
                refused_count=invalid_count,
                absent_count=len(materials) - invalid_count - len(available_kinds),
            )
            | dict(
                photo_count=available_kinds.count("photo"),
                document_count=available_kinds.count("document"),
            )
            | dict(intake_state="complete" if is_complete else "incomplete")
        )
    return rows


@cache
def document_quality(folder):
    ocr_by_key = {
        ocr_result["object_key"]: ocr_result
        for ocr_result in inference.document_fields(folder)
    }
    unreadable_result = dict.fromkeys(inference.FORM_FIELDS, "") | dict(
        status="unreadable", mean_confidence=0.0
    )
    rows = []
    for row in material_locators(folder):
        if row["kind"] == "document" and row["available"]:
            ocr_result = ocr_by_key.get(row["object_key"], unreadable_result)
            missing_fields = [
                name for name in inference.FORM_FIELDS if blank(ocr_result[name])
            ]
            claim_number_matches = trim(ocr_result["claim_number"]) == row["claim_id"]
            reasons = true_condition_names(
                ocr_unreadable=ocr_result["status"] != "success",
                ocr_confidence_below_threshold=ocr_result["mean_confidence"] < 0.70,
                required_fields_missing=missing_fields,
                claim_number_mismatch=not blank(ocr_result["claim_number"])
                and not claim_number_matches,
            )
            quality_fields = dict(
                claim_number_matches=claim_number_matches,
                failure_reasons=reasons,
                document_usable=not reasons,
            )
            rows.append(
                row
                | quality_fields
                | dict(
                    ocr_confidence=ocr_result["mean_confidence"],
                    missing_fields=missing_fields,
                )
            )
    return rows


@cache
def material_facts(folder):
    def get_primary_file_id(files):
        return min(
            ((row["file_order"], row["file_id"]) for row in files), default=(0, None)
        )[1]

    documents_by_claim = group_rows_by(document_quality(folder), "claim_id")
    rows = []
    for claim, materials in _group_by_claim(folder, material_locators(folder)):
        by_kind = group_rows_by(materials, "kind")
        photos = [
            row | usability(row["content"])
            for row in by_kind["photo"]
            if row["available"]
        ]
        documents = documents_by_claim[claim["claim_id"]]
        scores = [row["quality_score"] for row in photos] + [
            0.0 for row in by_kind["photo"] if row["locator_valid"]
        ]
        usable_photo_count = sum(row["photo_usable"] for row in photos)
        usable_document_count = sum(row["document_usable"] for row in documents)
        is_usable = (
            0 < usable_photo_count == len(by_kind["photo"])
            and 0 < usable_document_count == len(by_kind["document"])
            and not by_kind["unsupported"]
        )
        rows.append(
            claim
            | dict(
                photos=photos,
                material_count=len(materials),
                unsupported_material_count=len(by_kind["unsupported"]),
            )
            | dict(
                invalid_material_count=sum(
                    not row["locator_valid"]
                    for row in by_kind["photo"] + by_kind["document"]
                )
            )
            | dict(
                required_photo_count=len(by_kind["photo"]),
                required_document_count=len(by_kind["document"]),
            )
            | dict(
                available_photo_count=len(photos),
                available_document_count=len(documents),
            )
            | dict(
                readable_photo_count=sum(row["readable"] for row in photos),
                model_input_usable=is_usable,
            )
            | dict(
                usable_photo_count=usable_photo_count,
                usable_document_count=usable_document_count,
            )
            | dict(best_photo_quality_score=max(scores, default=None))
            | dict(
                primary_photo_file_id=get_primary_file_id(photos),
                primary_document_file_id=get_primary_file_id(documents),
            )
        )
    return rows


def photo_requests(folder):
    return [
        photo
        | dict(
            photo_sha256=photo["object_sha256"],
            description=trim(photo["description"]),
            prompt_text=...,
        )
        for claim in material_facts(folder)
        if claim["model_input_usable"]
        for photo in claim["photos"]
    ]


def bind_responses(folder):
    calls_by_file = group_rows_by(
        inference.calls(folder, "damage_assessment"), "subject_id", "file_id"
    )
    rows = []
    for photo in photo_requests(folder):
        file_calls = calls_by_file[photo["claim_id"], photo["file_id"]]
        call = (
            inference.latest(
                row
                for row in file_calls
                if row["input_sha256"] == photo["photo_sha256"]
            )
            or {}
        )
        binding = true_condition_names(
            answered=call.get("raw_response") is not None,
            call_failed=call,
            stale=file_calls,
            missing=True,
        )[0]
        rows.append(
            photo
            | dict(
                response_id=call.get("response_id"),
                raw_response=call.get("raw_response"),
                binding=binding,
            )
        )
    return rows


def damage_facts(folder):
    rows = []
    for claim, photos in _group_by_claim(folder, bind_responses(folder)):
        results = [
            inference.parse_assessment_response(photo["raw_response"])
            for photo in sorted(photos, key=lambda photo: photo["file_order"])
        ]
        successful_results = [
            result for result in results if result["status"] == "success"
        ]
        most_confident_result = max(
            successful_results, key=lambda result: result["confidence"], default={}
        )
        rows.append(
            claim
            | dict(
                good=successful_results,
                result_count=len(results),
                successful_count=len(successful_results),
            )
            | dict(
                model_status=true_condition_names(
                    not_run=not results,
                    success=successful_results == results,
                    failed=True,
                )[0]
            )
            | {
                f"{outcome}_count": sum(
                    result[f"{outcome}_result"] for result in successful_results
                )
                for outcome in ("positive", "negative")
            }
            | dict(
                conflicting_results=len(
                    {result["damage_visible"] for result in successful_results}
                )
                == 2
            )
            | dict(
                severity_hint=min(
                    (r["severity_hint"] for r in successful_results),
                    key=inference.SEVERITIES.index,
                    default="unknown",
                )
            )
            | dict(
                damage_confidence=min(
                    (result["confidence"] for result in successful_results),
                    default=None,
                )
            )
            | {
                name: most_confident_result.get(name, [])
                for name in ("damaged_parts", "damage_types")
            }
            | dict(
                uncertainty_reasons=[
                    item
                    for result in successful_results
                    for item in result["evidence_limitations"]
                ]
            )
        )
    return rows


def _compute_signals(packet, damage):
    successful_results = damage["good"]
    required_photo_count = packet["required_photo_count"]
    has_invalid_material = (
        packet["unsupported_material_count"] > 0 or packet["invalid_material_count"] > 0
    )
    material_signals = dict(
        unsupported_or_invalid_material=has_invalid_material,
        missing_required_photo=required_photo_count == 0,
        missing_required_document=packet["required_document_count"] == 0,
        photo_unreadable=packet["readable_photo_count"] < required_photo_count,
        photo_quality_too_low=packet["usable_photo_count"]
        < packet["readable_photo_count"]
        == required_photo_count,
        document_field_unreadable=packet["usable_document_count"]
        < packet["required_document_count"],
        model_input_unusable=has_invalid_material
        or any(result["confidence"] < 0.4 for result in successful_results),
    )
    review_signals = dict(
        model_output_failed=damage["model_status"] == "failed",
        damage_model_uncertain=any(
            0.4 <= result["confidence"] < 0.8 for result in successful_results
        ),
        vehicle_not_visible=any(
            not result["vehicle_visible"] for result in successful_results
        ),
        target_vehicle_unclear=any(
            not result["target_vehicle_clear"] for result in successful_results
        ),
        damage_has_uncertainty=any(
            not result["finding_determinate"] for result in successful_results
        ),
        high_severity_risk=any(
            result["severity_hint"] in ("severe", "total_loss")
            for result in successful_results
        ),
    )
    return material_signals, review_signals


def decision_signals(folder):
    rows = []
    for packet, damage in zip(material_facts(folder), damage_facts(folder)):
        material_signals, review_signals = _compute_signals(packet, damage)
        rows.append(
            damage
            | material_signals
            | review_signals
            | dict(
                risk_flag_count=sum(review_signals.values())
                + damage["conflicting_results"]
            )
        )
    return rows


def claim_disposition_publish(folder):
    reason_codes = dict(
        unsupported_or_invalid_material="model_input_unusable",
        damage_has_uncertainty="damage_model_uncertain",
    )
    reason_codes |= dict(high_severity_risk="high_severity_or_total_loss_risk")
    rows = []
    for packet, damage in zip(material_facts(folder), damage_facts(folder)):
        material_reasons, review_reasons = (
            true_condition_names(**signals)
            for signals in _compute_signals(packet, damage)
        )
        if material_reasons:
            disposition = "request_more_materials"
            confidence = "0.95"
            reason = material_reasons[0]
        elif not review_reasons and damage["negative_count"] == damage["result_count"]:
            disposition = "deny_claim"
            confidence = "0.88"
            reason = "no_visible_vehicle_damage"
        elif not review_reasons and damage["positive_count"] == damage["result_count"]:
            disposition = "approve_for_payment"
            confidence = "0.90"
            reason = "clear_low_risk_damage"
        else:
            disposition = "manual_review"
            confidence = "0.75"
            reason = [*review_reasons, "open_review_tasks"][0]
        rows.append(
            dict(
                claim_id=packet["claim_id"],
                disposition=disposition,
                disposition_confidence=Decimal(confidence),
            )
            | dict(
                primary_reason_code=reason_codes.get(reason, reason),
                created_by="claim_disposition_rules_v1",
            )
            | dict.fromkeys(
                (
                    "reason_summary",
                    "next_action",
                    "supporting_facts_json",
                    "decided_at",
                ),
                ...,
            )
        )
    return rows


def disposition_backtest(folder):
    labels_by_file = group_rows_by(table(folder, "photo_labels"), "claim_id", "file_id")
    material_groups = group_rows_by(
        material_locators(folder), "claim_id", "kind", "locator_valid"
    )

    def get_claim_labels(claim_id):
        photo_labels = [
            {
                label["damage_visible"]
                for label in labels_by_file[claim_id, photo["file_id"]]
            }
            - {None}
            for photo in material_groups[claim_id, "photo", True]
        ]
        return sorted(set().union(*photo_labels)) if all(photo_labels) else []

    labels_by_category = dict(
        damage_claims=[True],
        no_damage_claims=[False],
        mixed_claims=[False, True],
        unlabelled_claims=[],
    )
    rows = []
    for claims in group_rows_by(
        claim_disposition_publish(folder), "disposition", "primary_reason_code"
    ).values():
        claim_labels = [get_claim_labels(claim["claim_id"]) for claim in claims]
        expected_labels = dict(approve_for_payment=[True], deny_claim=[False]).get(
            claims[0]["disposition"]
        )
        agreement_rate = (
            claim_labels.count(expected_labels) / sum(map(bool, claim_labels))
            if expected_labels and any(claim_labels)
            else None
        )
        counts = {
            category: claim_labels.count(labels)
            for category, labels in labels_by_category.items()
        }
        rows.append(
            claims[0]
            | counts
            | dict(claim_count=len(claims), agreement_rate=agreement_rate)
        )
    return rows
