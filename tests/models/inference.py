"""Reference model of OCR line and model response parsing, using Python's JSON and date parsers."""

import json
import re
from datetime import timedelta
from functools import cache

from tests.models.common import (
    INVALID,
    WHITESPACE_CHARS,
    blank,
    collapse_whitespace,
    day,
    distinct,
    to_fraction,
    group_rows_by,
    round_half_up,
    true_condition_names,
    is_number,
    is_strings,
    parse_strict_json,
    table,
    trim,
)

FLAGS = ("vehicle_visible", "target_vehicle_clear", "damage_visible")
SEVERITIES = ("total_loss", "severe", "moderate", "minor", "none", "unknown")
FORM_FIELDS = ("claim_number", "claimant_name", "loss_date")
_LIMITATIONS = {
    "blur",
    "occlusion",
    "low_resolution",
    "target_vehicle_unclear",
    "insufficient_view",
    "image_integrity_or_authenticity_concern",
    "conflicting_visual_cues",
}


def calls(folder, task):
    return [
        row for row in distinct(table(folder, "model_responses")) if row["task"] == task
    ]


def latest(rows):
    return max(
        rows, key=lambda row: (row["finished_at"], row["response_id"]), default=None
    )


def latency(call):
    return (call["finished_at"] - call["requested_at"]) / timedelta(milliseconds=1)


def _parse_ocr_line(row):
    corners = row["corners"] or []
    points = [
        point for point in zip(corners[::2], corners[1::2]) if None not in point
    ] or [(0, 10 * row["line_no"])]
    xs, ys = ([round_half_up(value, 2) for value in axis] for axis in zip(*points))
    confidence = to_fraction(round_half_up(min(max(0, row["confidence"] or 0), 1), 4))
    return row | dict(
        text=trim(row["text"]),
        confidence=confidence,
        left=min(xs),
        top=min(ys),
        right=max(xs),
        bottom=max(ys),
    )


@cache
def ocr_documents(folder):
    documents = []
    for (bucket, key), rows in group_rows_by(
        distinct(table(folder, "ocr_lines")), "bucket", "object_key"
    ).items():
        lines = [_parse_ocr_line(row) for row in rows if not blank(row["text"])]
        lines.sort(key=lambda line: (line["top"], line["left"], line["line_no"]))
        documents.append(
            dict(bucket=bucket, object_key=key, lines=lines, line_count=len(lines))
            | dict(
                status="success" if lines else "unreadable",
                failure_reason=None if lines else "no_text_detected",
            )
            | dict(full_text="\n".join(line["text"] for line in lines))
            | dict(
                mean_confidence=round_half_up(
                    sum(line["confidence"] for line in lines) / max(len(lines), 1), 4
                )
            )
        )
    return documents


def _parse_loss_date(text):
    parts = next(
        (parts for separator in "-/." if len(parts := text.split(separator)) == 3),
        [""] * 3,
    )
    if "/" in text and len(parts[2]) == 4:
        parts = [parts[2], *parts[:2]]
    return str(day("-".join(part.zfill(2) for part in parts)) or "")


def _form(lines):
    def vertical_distance(line_a, line_b):
        return abs(
            (line_a["top"] + line_a["bottom"]) / 2
            - (line_b["top"] + line_b["bottom"]) / 2
        )

    def is_right_of_label(label, line):
        max_height = max(
            1, label["bottom"] - label["top"], line["bottom"] - line["top"]
        )
        return (
            line["left"] >= label["right"] - 20
            and vertical_distance(label, line) <= 0.65 * max_height
        )

    label_pattern = re.compile(
        r"(?:(claim\s*(?:number|no\.|no|#))|(claimant\s*name)|(loss\s*date))\s*[:#-]?",
        re.IGNORECASE,
    )
    unassigned_lines = [line for line in lines if not label_pattern.match(line["text"])]
    inline_values = dict.fromkeys(FORM_FIELDS, "")
    adjacent_values = {}
    for label in lines:
        if match := label_pattern.match(label["text"]):
            field = FORM_FIELDS[match.lastindex - 1]
            inline_values[field] = label["text"][match.end() :].strip(
                WHITESPACE_CHARS + ":-"
            )
            candidates = [
                line for line in unassigned_lines if is_right_of_label(label, line)
            ]
            if candidates and not inline_values[field]:
                unassigned_lines.remove(
                    nearest := min(
                        candidates,
                        key=lambda line: (vertical_distance(label, line), line["left"]),
                    )
                )
                adjacent_values[field] = nearest["text"]
    fields = inline_values | adjacent_values
    return fields | dict(loss_date=_parse_loss_date(fields["loss_date"]))


def document_fields(folder):
    return [
        document | _form(document["lines"])
        for document in ocr_documents(folder)
        if document["bucket"] == "claim-files"
    ]


class _JsonObjectWithPairs(dict):
    """A JSON object that preserves its original key-value pairs, including duplicate keys."""

    def __init__(self, written):
        super().__init__(written)
        self.written = written

    def items(self):
        return self.written


def _parse_lenient_json_object(raw_response):
    lines = trim(raw_response).split("\n")
    if lines[0].startswith("```"):
        lines = lines[1:-1] if trim(lines[-1]).startswith("```") else lines[1:]
    text = trim("\n".join(lines))
    payload = parse_strict_json(text, object_pairs_hook=_JsonObjectWithPairs)
    if payload is INVALID and "{" in text:
        payload = parse_strict_json(
            text[text.index("{") : text.rfind("}") + 1],
            object_pairs_hook=_JsonObjectWithPairs,
        )
    return payload if isinstance(payload, dict) else None


def _to_float(value):
    if isinstance(value, str) and re.fullmatch(
        r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", trim(value)
    ):
        return float(value)
    return float(value) if is_number(value) else None


def parse_report_response(raw_response):
    def to_bool(value):
        bool_literals = dict.fromkeys(
            "true yes on t y 1".split(), True
        ) | dict.fromkeys("false no off f n 0".split(), False)
        return (
            bool_literals.get(value.lower())
            if isinstance(value, str)
            else bool(value) if value in (0, 1) else None
        )

    def parse_field(name, value):
        if name in FLAGS:
            return to_bool(value)
        if name == "confidence":
            return (
                confidence
                if (confidence := _to_float(value)) is not None and 0 <= confidence <= 1
                else None
            )
        return (
            value
            if (is_strings(value) if defaults[name] == [] else isinstance(value, str))
            else None
        )

    defaults = dict.fromkeys(FLAGS, False) | dict(
        damaged_parts=[], damage_types=[], uncertainty_reasons=[]
    )
    defaults |= dict(severity_hint="unknown", evidence_description="", confidence=0.0)
    payload = _parse_lenient_json_object(raw_response)
    fields = {
        name: parse_field(name, value)
        for name, value in (payload or {}).items()
        if name in defaults
    }
    if raw_response is None:
        fields = dict(
            status="failed",
            damage_types=["unknown"],
            uncertainty_reasons=["model_call_failed"],
        )
    elif payload is None or None in fields.values():
        fields = dict(
            status="parse_error",
            damage_types=["unknown"],
            uncertainty_reasons=["model_output_parse_error"],
        )
    row = dict(status="success") | defaults | fields
    is_confident = (
        row["vehicle_visible"]
        and row["target_vehicle_clear"]
        and row["confidence"] >= 0.65
    )
    return row | dict(needs_review=not is_confident or bool(row["uncertainty_reasons"]))


def damage_reports(folder):
    return [
        call | parse_report_response(call["raw_response"])
        for call in calls(folder, "damage_report")
    ]


def _repair_response(payload):
    def get_field(aliases):
        return next(
            (payload[name] for name in aliases.split() if name in payload), None
        )

    def to_text(value):
        return (
            ""
            if value is None
            else (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
        )

    def to_bool(value, default=False):
        if isinstance(value, int | float):
            return value != 0
        if trim(to_text(value)).lower() in (
            "true",
            "1",
            "yes",
            "visible",
            "present",
            "clear",
        ):
            return True
        return default and trim(to_text(value)).lower() not in (
            "false",
            "0",
            "no",
            "not visible",
            "absent",
            "unclear",
        )

    def to_list(value):
        items = (
            map(to_text, value)
            if isinstance(value, list)
            else re.split("[,;/]", to_text(value))
        )
        return [trim(item) for item in items if not blank(item)]

    vehicle_visible = to_bool(
        get_field("vehicle_visible vehicle vehicle_present car_visible")
    )
    damage_visible = to_bool(get_field("damage_visible damage damage_present"))
    confidence_levels = {
        "very high": 0.85,
        "high": 0.85,
        "medium": 0.6,
        "moderate": 0.6,
        "low": 0.35,
        "weak": 0.35,
    }
    numeric_confidence = _to_float(get_field("confidence"))
    return dict(
        vehicle_visible=vehicle_visible,
        target_vehicle_clear=to_bool(
            get_field("target_vehicle_clear target_clear vehicle_clear"),
            vehicle_visible,
        ),
        damage_visible=damage_visible,
        damaged_parts=to_list(get_field("damaged_parts damage_parts parts part")),
        damage_types=to_list(get_field("damage_types damage_type types type"))
        or ["unknown" if damage_visible else "none_visible"],
        uncertainty_reasons=to_list(
            get_field("uncertainty_reasons uncertainty limitations")
        ),
        severity_hint=to_text(get_field("severity_hint severity")).lower() or "unknown",
        confidence=(
            confidence_levels.get(trim(to_text(get_field("confidence"))).lower(), 0.5)
            if numeric_confidence is None
            else min(max(numeric_confidence, 0.0), 1.0)
        ),
    )


def repair_responses(folder):
    responses = [
        (call, _parse_lenient_json_object(call["raw_response"]))
        for call in calls(folder, "damage_report")
    ]
    return [
        call | _repair_response(payload)
        for call, payload in responses
        if payload is not None
    ]


def _validate_assessment(raw_response):
    text = trim(raw_response)
    if text.startswith("```"):
        text = trim(text[7 if text[3:7].lower() == "json" else 3 :].removesuffix("```"))
    payload = parse_strict_json(text)
    get = payload.get if isinstance(payload, dict) else {}.get
    limitations = (
        [trim(item) for item in get("evidence_limitations")]
        if is_strings(get("evidence_limitations"))
        else None
    )
    severity = (
        trim(get("severity_hint")).lower()
        if isinstance(get("severity_hint"), str)
        else None
    )
    errors = true_condition_names(
        invalid_json=payload is INVALID,
        response_not_object=not isinstance(payload, dict),
        invalid_boolean_fields=any(type(get(name)) is not bool for name in FLAGS),
        invalid_list_fields=not (
            is_strings(get("damaged_parts")) and is_strings(get("damage_types"))
        ),
        invalid_evidence_summary=not isinstance(get("evidence_summary"), str)
        or blank(get("evidence_summary")),
        invalid_finding_determinate=type(get("finding_determinate")) is not bool,
        invalid_evidence_limitations=limitations is None
        or len(set(limitations) & _LIMITATIONS) < len(limitations),
        indeterminate_without_evidence_limitation=not get("finding_determinate")
        and not limitations,
        invalid_severity=severity not in SEVERITIES,
        invalid_confidence=not (
            is_number(get("confidence")) and 0 <= get("confidence") <= 1
        ),
    )
    if errors:
        defaults = dict(
            finding_determinate=None,
            damaged_parts=[],
            damage_types=[],
            evidence_limitations=[],
            confidence=0.0,
        )
        return (
            dict.fromkeys(FLAGS, False)
            | defaults
            | dict(status="invalid_response", error=errors[0], severity_hint="unknown")
        )
    return (
        {name: get(name) for name in (*FLAGS, "finding_determinate")}
        | {
            name: [trim(item) for item in get(name) if not blank(item)]
            for name in ("damaged_parts", "damage_types")
        }
        | dict(
            evidence_limitations=limitations,
            severity_hint=severity,
            confidence=round_half_up(get("confidence"), 4),
        )
        | dict(status="success", error=None)
    )


def parse_assessment_response(raw_response):
    row = _validate_assessment(raw_response)
    has_damaged_parts, has_damage_types = (
        any(
            item.lower() not in ("unknown", "none", "none_visible", "no_damage")
            for item in row[name]
        )
        for name in ("damaged_parts", "damage_types")
    )
    is_conclusive = all(
        (
            row["finding_determinate"],
            row["confidence"] >= 0.8,
            row["vehicle_visible"],
            row["target_vehicle_clear"],
        )
    )
    damage_indicators = (row["damage_visible"], has_damaged_parts, has_damage_types)
    return row | dict(
        meaningful_parts=has_damaged_parts,
        meaningful_types=has_damage_types,
        blocking_limitation_count=(
            0 if row["finding_determinate"] else len(row["evidence_limitations"])
        ),
        positive_result=is_conclusive
        and all(damage_indicators)
        and row["severity_hint"] in ("minor", "moderate"),
        negative_result=is_conclusive
        and not any(damage_indicators)
        and row["severity_hint"] in ("none", "unknown"),
    )


def validate_damage_responses(folder):
    return [
        call | parse_assessment_response(call["raw_response"])
        for call in calls(folder, "damage_assessment")
    ]


classify_damage = validate_damage_responses


def audit_fact(raw_response):
    field_names = "document_type expert_id supplier_name recommended participated recused evidence_quote confidence".split()
    invalid_result = dict.fromkeys(field_names) | dict(valid=False)
    lines = trim(raw_response).split("\n")
    if trim(lines[0]).lower() == "```json" and lines[-1] == "```":
        lines = lines[1:-1]
    pairs = parse_strict_json("\n".join(lines), object_pairs_hook=tuple)
    if not isinstance(pairs, tuple) or sorted(name for name, _ in pairs) != sorted(
        field_names
    ):
        return invalid_result
    fact = dict(pairs)
    field_types = [type(fact[name]).__name__ for name in field_names[1:7]]
    allowed_schemas = [
        ("recommendation_record", "str str bool NoneType NoneType str".split()),
        ("committee_minutes", "str NoneType NoneType bool bool str".split()),
    ]
    if (fact["document_type"], field_types) not in allowed_schemas or not (
        is_number(fact["confidence"]) and 0 <= fact["confidence"] <= 1
    ):
        return invalid_result
    fact = {
        name: collapse_whitespace(value) if isinstance(value, str) else value
        for name, value in fact.items()
    }
    fact |= dict(
        expert_id=fact["expert_id"].upper(),
        confidence=round_half_up(fact["confidence"], 4),
        valid=True,
    )
    is_placeholder = fact["evidence_quote"].lower() in (
        "n/a",
        "unknown",
        "原文",
        "图片原文",
        "证据原文",
    )
    return (
        invalid_result
        if is_placeholder
        or "" in fact.values()
        or not re.fullmatch("EXP-[0-9]{3}", fact["expert_id"])
        else fact
    )


def validate_audit_facts(folder):
    return [
        call | audit_fact(call["raw_response"]) for call in calls(folder, "audit_fact")
    ]


def stream_response_ledger(folder):
    calls_by_request = group_rows_by(
        distinct(table(folder, "model_responses")),
        "task",
        "subject_id",
        "file_id",
        "input_sha256",
    )
    return [
        latest(rows)
        | dict(
            calls=len(rows),
            failed_calls=sum(row["raw_response"] is None for row in rows),
        )
        | dict(answered=latest(rows)["raw_response"] is not None)
        for rows in calls_by_request.values()
    ]


def stream_model_error_budget(folder):
    reports_by_day = group_rows_by(
        (row | dict(day=row["requested_at"].date()) for row in damage_reports(folder)),
        "day",
    )
    return [
        dict(
            request_day=day,
            calls=len(rows),
            error_rate=sum(row["status"] != "success" for row in rows) / len(rows),
        )
        | {
            f"{status}_calls": sum(row["status"] == status for row in rows)
            for status in ("success", "parse_error", "failed")
        }
        | dict(
            mean_latency_ms=sum(map(latency, rows)) / len(rows),
            max_latency_ms=max(map(latency, rows)),
        )
        for day, rows in reports_by_day.items()
    ]
