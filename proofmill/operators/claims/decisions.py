"""Apply deterministic rules to the model's photo assessments to recommend a disposition for each claim."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.functions.json_values import (
    is_json,
    to_json_object,
    starts_like_json_object,
)
from proofmill.functions.sql import (
    EMPTY_STRING_ARRAY,
    evaluate_once,
    exprs,
    first_match,
    is_in,
    quoted,
    map_lookup,
)
from proofmill.functions.text import blank
from proofmill.operators.claims.packets import PACKET_COUNTS
from proofmill.operators.inference import ASSESSMENT_TASK
from proofmill.operators.inference.damage_assessments import (
    DECISIVE_CONFIDENCE,
    SEVERITIES,
    classify_assessments,
    validate_assessments,
)
from proofmill.operators.inference.responses import get_latest_responses
from proofmill.operators.quality import (
    count_unmatched_keys,
    count_violations,
    union_by_name,
)

RULES_VERSION = "claim_disposition_rules_v1"

DISPOSITION_SCHEMA = (
    "claim_id string, disposition string, disposition_confidence decimal(4,2), primary_reason_code string, "
    "reason_summary string, next_action string, supporting_facts_json string, created_by string, decided_at timestamp"
)

_MATERIAL_SIGNALS = {
    "unsupported_or_invalid_material": "unsupported_material_count + invalid_material_count > 0",
    "missing_required_photo": "required_photo_count = 0",
    "missing_required_document": "required_document_count = 0",
    "photo_unreadable": "readable_photo_count < required_photo_count",
    "photo_quality_too_low": "NOT photo_unreadable AND usable_photo_count < required_photo_count",
    "document_field_unreadable": "usable_document_count < required_document_count",
    "model_input_unusable": "unsupported_or_invalid_material OR has_worthless_result IS TRUE",
}
_REVIEW_SIGNALS = {
    "model_output_failed": "model_status = 'failed'",
    "damage_model_uncertain": "has_doubtful_result IS TRUE",
    "vehicle_not_visible": "vehicle_visible IS FALSE",
    "target_vehicle_unclear": "target_vehicle_clear IS FALSE",
    "damage_has_uncertainty": "finding_determinate IS FALSE",
    "high_severity_risk": "severity_hint IN ('severe', 'total_loss')",
}
SIGNALS = (*_MATERIAL_SIGNALS, *_REVIEW_SIGNALS)

# Reason code overrides. All other signals use their name as the reason code.
_REASON_CODES = {
    "unsupported_or_invalid_material": "model_input_unusable",
    "damage_has_uncertainty": "damage_model_uncertain",
    "high_severity_risk": "high_severity_or_total_loss_risk",
}

# Maps each disposition to its fixed (confidence, reason summary, next action).
_DISPOSITIONS = {
    "request_more_materials": (
        "0.95",
        "The photos or forms on file are missing, unreadable or too poor to assess the claim.",
        "Ask the claimant for new copies of the files concerned.",
    ),
    "manual_review": (
        "0.75",
        "The packet is usable, but its findings are doubtful, contradictory or serious.",
        "Hand the claim and its supporting facts to an adjuster.",
    ),
    "deny_claim": (
        "0.88",
        "Every photo clearly shows the vehicle without damage.",
        "Have the denial confirmed, then inform the claimant as the policy requires.",
    ),
    "approve_for_payment": (
        "0.90",
        "Every photo clearly shows minor or moderate damage, and the form is in order.",
        "Pass the claim on for settlement.",
    ),
}


@dataclass(frozen=True)
class DecisionRules:
    """Minimum confidence thresholds for an assessment to be usable and to support an approval or denial."""

    usable_confidence: float = 0.40
    decisive_confidence: float = DECISIVE_CONFIDENCE


def bind_responses(requests: DataFrame, response_log: DataFrame) -> DataFrame:
    """Join each photo request to the latest response for its content hash, with the match status in `binding`."""
    latest_responses = get_latest_responses(response_log, ASSESSMENT_TASK).selectExpr(
        "subject_id AS claim_id",
        "file_id",
        "input_sha256 AS photo_sha256",
        "response_id",
        "raw_response",
    )
    logged_files = response_log.filter(f"task = '{ASSESSMENT_TASK}'").selectExpr(
        "subject_id AS claim_id", "file_id", "true AS asked"
    )
    binding_expr = first_match(
        {
            "answered": "raw_response IS NOT NULL",
            "call_failed": "response_id IS NOT NULL",
            "stale": "asked",
        },
        "missing",
    )
    return (
        requests.join(logged_files.distinct(), ["claim_id", "file_id"], "left")
        .join(latest_responses, ["claim_id", "file_id", "photo_sha256"], "left")
        .selectExpr(
            "claim_id",
            "file_id",
            "file_order",
            "photo_sha256",
            "response_id",
            f"{binding_expr} AS binding",
            "raw_response",
        )
    )


def add_damage_facts(
    packets: DataFrame, responses: DataFrame, rules: DecisionRules = DecisionRules()
) -> DataFrame:
    """Aggregate photo assessments per claim, using worst-case values, and join them to the claim's packet.

    A photo without a valid response counts as an unsuccessful result and is excluded from all other aggregates.
    """
    severities_expr = f"array({', '.join(map(quoted, SEVERITIES))})"
    is_uncertain = f"confidence >= {rules.usable_confidence}D AND confidence < {rules.decisive_confidence}D"
    success_aggs = {
        "successful_count": "count(*)",
        "positive_count": "count_if(positive_result)",
        "negative_count": "count_if(negative_result)",
        "vehicle_visible": "bool_and(vehicle_visible)",
        "target_vehicle_clear": "bool_and(target_vehicle_clear)",
        "finding_determinate": "bool_and(finding_determinate)",
        "damage_visible": "bool_or(damage_visible)",
        "damage_everywhere": "bool_and(damage_visible)",
        "worst_severity": f"max(array_position({severities_expr}, severity_hint))",
        "damage_confidence": "min(confidence)",
        "has_worthless_result": f"bool_or(confidence < {rules.usable_confidence}D)",
        "has_doubtful_result": f"bool_or({is_uncertain})",
        "surest": "min(struct(-confidence, file_order, damaged_parts, damage_types))",
        "limitations": "collect_list(struct(file_order, evidence_limitations))",
    }
    per_claim = (
        classify_assessments(validate_assessments(responses), rules.decisive_confidence)
        .groupBy("claim_id")
        .agg(
            *exprs(
                "count(*) AS result_count",
                *(
                    f"{agg_expr} FILTER (WHERE status = 'success') AS {name}"
                    for name, agg_expr in success_aggs.items()
                ),
            )
        )
    )
    status_expr = first_match(
        {"not_run": "result_count = 0", "success": "successful_count = result_count"},
        "failed",
    )
    return (
        packets.join(per_claim, "claim_id", "left")
        .fillna(
            0, ["result_count", "successful_count", "positive_count", "negative_count"]
        )
        .selectExpr(
            "* EXCEPT (damage_everywhere, worst_severity, surest, limitations)",
            f"{status_expr} AS model_status",
            "(damage_visible AND NOT damage_everywhere) IS TRUE AS conflicting_results",
            f"element_at({severities_expr}, int(coalesce(worst_severity, 1))) AS severity_hint",
            f"coalesce(surest.damaged_parts, {EMPTY_STRING_ARRAY}) AS damaged_parts",
            f"coalesce(surest.damage_types, {EMPTY_STRING_ARRAY}) AS damage_types",
            f"coalesce(flatten(sort_array(limitations).evidence_limitations), {EMPTY_STRING_ARRAY}) AS uncertainty_reasons",
        )
    )


def add_decision_signals(facts: DataFrame) -> DataFrame:
    """Add a non-null boolean column for each decision signal, plus `risk_flag_count`."""
    risk_count_expr = " + ".join(
        f"int({name})" for name in (*_REVIEW_SIGNALS, "conflicting_results")
    )
    signal_exprs = (
        f"{condition} AS {name}"
        for name, condition in (_MATERIAL_SIGNALS | _REVIEW_SIGNALS).items()
    )
    return facts.selectExpr("*", *signal_exprs, f"{risk_count_expr} AS risk_flag_count")


def _build_disposition_expr() -> str:
    """Build the CASE expression that selects a disposition and reason code.

    Material signals take precedence, followed by review signals. Approval or denial requires all photos to agree.
    """
    rules = [
        *(
            (name, "request_more_materials", _REASON_CODES.get(name, name))
            for name in _MATERIAL_SIGNALS
        ),
        *(
            (name, "manual_review", _REASON_CODES.get(name, name))
            for name in _REVIEW_SIGNALS
        ),
        (
            "negative_count = result_count AND result_count > 0",
            "deny_claim",
            "no_visible_vehicle_damage",
        ),
        (
            "positive_count = result_count AND result_count > 0",
            "approve_for_payment",
            "clear_low_risk_damage",
        ),
        ("true", "manual_review", "open_review_tasks"),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{disposition}' AS disposition, '{reason}' AS reason)"
        for condition, disposition, reason in rules
    )
    return f"CASE {when_clauses} END"


def _with_supporting_facts(signals: DataFrame) -> DataFrame:
    primary_file_fields = {
        "primary_photo_sha256": "primary_photo.sha256",
        "photo_quality": "primary_photo.quality",
        "primary_document_sha256": "primary_document.sha256",
        "document_fields": "primary_document.fields",
        "document_quality": "primary_document.quality",
    }
    fact_cols = (
        *PACKET_COUNTS,
        *primary_file_fields,
        "best_photo_quality_score",
        "primary_photo_file_id",
        "primary_document_file_id",
        "model_input_usable",
        "model_status",
        "result_count",
        "successful_count",
        "positive_count",
        "negative_count",
        "conflicting_results",
        "vehicle_visible",
        "target_vehicle_clear",
        "damage_visible",
        "damage_confidence",
        "damaged_parts",
        "damage_types",
        "severity_hint",
        "uncertainty_reasons",
        "risk_flag_count",
    )
    flattened = signals.selectExpr(
        "*", *(f"{field} AS {name}" for name, field in primary_file_fields.items())
    )
    return flattened.selectExpr(
        "*", f"{to_json_object(fact_cols)} AS supporting_facts_json"
    )


def decide_dispositions(signals: DataFrame, decided_at: datetime) -> DataFrame:
    """Return the recommended disposition for each claim, with its primary reason and supporting facts."""
    confidence_expr, summary_expr, action_expr = (
        map_lookup("ruling.disposition", dict(zip(_DISPOSITIONS, values)))
        for values in zip(*_DISPOSITIONS.values())
    )
    dispositions = evaluate_once(
        _with_supporting_facts(signals), ruling=_build_disposition_expr()
    ).selectExpr(
        "claim_id",
        "ruling.disposition",
        f"CAST({confidence_expr} AS DECIMAL(4, 2)) AS disposition_confidence",
        "ruling.reason AS primary_reason_code",
        f"{summary_expr} AS reason_summary",
        f"{action_expr} AS next_action",
        "supporting_facts_json",
        f"'{RULES_VERSION}' AS created_by",
    )
    return dispositions.withColumn("decided_at", F.lit(decided_at))


def check_dispositions(dispositions: DataFrame, claims: DataFrame) -> DataFrame:
    """Count data quality violations in the dispositions before publishing."""
    checks = {
        "unknown_disposition": f"NOT {is_in('disposition', _DISPOSITIONS)}",
        "bad_confidence": "(disposition_confidence BETWEEN 0 AND 1) IS NOT TRUE",
        "blank_text": blank(
            "primary_reason_code", "reason_summary", "next_action", "created_by"
        ),
        "bad_supporting_facts": f"NOT ({starts_like_json_object('supporting_facts_json')} AND {is_json('supporting_facts_json')})",
        "missing_id_or_time": "claim_id IS NULL OR decided_at IS NULL",
    }
    coverage_violations = count_unmatched_keys(
        dispositions, claims, "claim_id", "not_one_row_per_claim"
    )
    return union_by_name(count_violations(dispositions, checks), coverage_violations)
