"""Strict parsing and validation of the damage assessments used in claim decisions."""

from pyspark.sql import DataFrame

from proofmill.functions.json_values import (
    as_boolean,
    as_number,
    as_string,
    as_strings,
    fields,
    is_json,
    starts_like_json_object,
)
from proofmill.functions.sql import (
    EMPTY_STRING_ARRAY,
    evaluate_once,
    first_match,
    is_in,
    quoted,
    struct_of,
)
from proofmill.functions.text import blank, trim_and_drop_blanks, trim_whitespace
from proofmill.operators.inference.damage_reports import FLAGS
from proofmill.operators.inference.responses import strip_code_fence

DECISIVE_CONFIDENCE = 0.80

# Allowed assessment values. Severities are listed in ascending order.
SEVERITIES = ("unknown", "none", "minor", "moderate", "severe", "total_loss")
LIMITATIONS = (
    "blur",
    "occlusion",
    "low_resolution",
    "target_vehicle_unclear",
    "insufficient_view",
    "image_integrity_or_authenticity_concern",
    "conflicting_visual_cues",
)
_NO_FINDING_VALUES = ("unknown", "none", "none_visible", "no_damage")

_CODE_FENCE_PATTERN = r"(?i)\A```(?:json)?|```\z"
_FIELD_PARSERS = {
    **dict.fromkeys((*FLAGS, "finding_determinate"), as_boolean),
    **dict.fromkeys(
        ("damaged_parts", "damage_types"),
        lambda value: trim_and_drop_blanks(as_strings(value)),
    ),
    "evidence_limitations": lambda value: f"transform({as_strings(value)}, item -> {trim_whitespace('item')})",
    "evidence_summary": as_string,
    "severity_hint": lambda value: f"lower({trim_whitespace(as_string(value))})",
    "confidence": as_number,
}


def validate_assessments(responses: DataFrame) -> DataFrame:
    """Add each response's `status`, first validation `error`, and parsed findings.

    No type coercion is applied. Invalid responses get neutral defaults and zero confidence.
    """
    parsed_fields = struct_of(
        **{name: parser(f"reply.{name}") for name, parser in _FIELD_PARSERS.items()}
    )
    known_limitations = f"array_intersect(read.evidence_limitations, array({', '.join(map(quoted, LIMITATIONS))}))"
    error_expr = first_match(
        {
            "invalid_json": f"NOT {is_json('json')}",
            "response_not_object": f"NOT {starts_like_json_object('json')}",
            "invalid_boolean_fields": " OR ".join(
                f"read.{flag} IS NULL" for flag in FLAGS
            ),
            "invalid_list_fields": "read.damaged_parts IS NULL OR read.damage_types IS NULL",
            "invalid_evidence_summary": blank("read.evidence_summary"),
            "invalid_finding_determinate": "read.finding_determinate IS NULL",
            "invalid_evidence_limitations": f"({known_limitations} = read.evidence_limitations) IS NOT TRUE",
            "indeterminate_without_evidence_limitation": (
                "NOT read.finding_determinate AND size(read.evidence_limitations) = 0"
            ),
            "invalid_severity": f"NOT {is_in('read.severity_hint', SEVERITIES)}",
            "invalid_confidence": "(read.confidence BETWEEN 0 AND 1) IS NOT TRUE",
        }
    )
    defaults = {
        **dict.fromkeys(FLAGS, "false"),
        "finding_determinate": "NULL",
        **dict.fromkeys(
            ("damaged_parts", "damage_types", "evidence_limitations"),
            EMPTY_STRING_ARRAY,
        ),
        "severity_hint": "'unknown'",
    }
    validated = evaluate_once(
        responses,
        json=strip_code_fence(_CODE_FENCE_PATTERN),
        reply=fields("json", _FIELD_PARSERS),
        read=parsed_fields,
        error=error_expr,
    )
    return validated.selectExpr(
        *responses.columns,
        "if(error IS NULL, 'success', 'invalid_response') AS status",
        "error",
        *(
            f"if(error IS NULL, read.{name}, {default}) AS {name}"
            for name, default in defaults.items()
        ),
        "if(error IS NULL, round(read.confidence, 4), 0) AS confidence",
    )


def classify_assessments(
    assessments: DataFrame, min_confidence: float = DECISIVE_CONFIDENCE
) -> DataFrame:
    """Flag valid, conclusive findings of minor or moderate damage (`positive_result`) or no damage (`negative_result`)."""

    def has_findings(array_col: str) -> str:
        return f"exists({array_col}, item -> NOT {is_in('lower(item)', _NO_FINDING_VALUES)})"

    is_conclusive = (
        f"status = 'success' AND finding_determinate AND confidence >= {min_confidence}D "
        "AND vehicle_visible AND target_vehicle_clear"
    )
    return assessments.selectExpr(
        "*",
        f"{has_findings('damaged_parts')} AS meaningful_parts",
        f"{has_findings('damage_types')} AS meaningful_types",
        "if(finding_determinate IS FALSE, bigint(size(evidence_limitations)), 0) AS blocking_limitation_count",
        f"""{is_conclusive} AND damage_visible AND meaningful_parts AND meaningful_types
            AND severity_hint IN ('minor', 'moderate') AS positive_result""",
        f"""{is_conclusive} AND NOT (damage_visible OR meaningful_parts OR meaningful_types)
            AND severity_hint IN ('none', 'unknown') AS negative_result""",
    )
