"""Lenient parsing of free-form photo damage reports."""

from pyspark.sql import DataFrame

from proofmill.functions.json_values import (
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
    let,
    is_in,
    struct_of,
)
from proofmill.functions.text import parse_decimal, trim_whitespace
from proofmill.operators.inference.responses import strip_code_fence

MIN_CONFIDENCE = 0.65

FLAGS = ("vehicle_visible", "target_vehicle_clear", "damage_visible")

# Boolean strings accepted without repair.
_TRUE_STRINGS = ("true", "yes", "on", "t", "y", "1")
_FALSE_STRINGS = ("false", "no", "off", "f", "n", "0")


def with_parsed_response(responses: DataFrame, field_names: list[str]) -> DataFrame:
    """Extract `json` from `raw_response` and, if it is an object, add the requested fields as `reply`.

    The object may be bare, in a code fence, or embedded in text, where the outermost braces delimit it.
    """
    embedded_json = r"regexp_extract(unfenced, r'(?s)\A[^{]*+(\{.*\})', 1)"
    return evaluate_once(
        responses,
        unfenced=strip_code_fence(r"\A```.*|\R\h*```.*\z"),
        json=f"CASE WHEN {is_json('unfenced')} THEN unfenced WHEN {is_json(embedded_json)} THEN {embedded_json} END",
        reply=f"if({starts_like_json_object('json')}, {fields('json', field_names)}, NULL)",
    )


def parse_boolean(
    text: str, true_values: tuple[str, ...], false_values: tuple[str, ...]
) -> str:
    """Build a SQL expression that maps the listed strings to true or false, and anything else to null."""
    return f"CASE WHEN {is_in(text, true_values)} THEN true WHEN {is_in(text, false_values)} THEN false END"


def _parse_flag(value: str) -> str:
    return parse_boolean(
        f"lower(try_cast({value} AS STRING))", _TRUE_STRINGS, _FALSE_STRINGS
    )


def _parse_fraction(value: str) -> str:
    number = f"coalesce({as_number(value)}, {parse_decimal(trim_whitespace(as_string(value)))})"
    return let("number", number, "if(number BETWEEN 0 AND 1, number, NULL)")


# Maps each report field to its (parser, default) pair.
_FIELDS = {
    **dict.fromkeys(FLAGS, (_parse_flag, "false")),
    **dict.fromkeys(
        ("damaged_parts", "damage_types", "uncertainty_reasons"),
        (as_strings, EMPTY_STRING_ARRAY),
    ),
    "severity_hint": (as_string, "'unknown'"),
    "evidence_description": (as_string, "''"),
    "confidence": (_parse_fraction, "0D"),
}


def parse_damage_reports(
    responses: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add each response's `status`, typed findings and `needs_review`.

    Missing fields use their defaults, but fields that are present must parse. Failed calls and unparseable
    responses get zero confidence and a failure reason, so they are routed to manual review.
    """
    parsed_fields = {
        name: f"if(reply.{name} IS NULL, {default}, {parser(f'reply.{name}')})"
        for name, (parser, default) in _FIELDS.items()
    }
    has_invalid_field = " OR ".join(f"read.{name} IS NULL" for name in _FIELDS)
    status_expr = first_match(
        {
            "failed": "raw_response IS NULL",
            "parse_error": f"reply IS NULL OR {has_invalid_field}",
        },
        "success",
    )
    fallbacks = {name: default for name, (_, default) in _FIELDS.items()} | {
        "damage_types": "array('unknown')",
        "uncertainty_reasons": "array(if(status = 'failed', 'model_call_failed', 'model_output_parse_error'))",
    }
    is_uncertain = f"NOT (vehicle_visible AND target_vehicle_clear) OR confidence < {min_confidence}D"
    return evaluate_once(
        with_parsed_response(responses, list(_FIELDS)), read=struct_of(**parsed_fields)
    ).selectExpr(
        *responses.columns,
        f"{status_expr} AS status",
        *(
            f"if(status = 'success', read.{name}, {fallback}) AS {name}"
            for name, fallback in fallbacks.items()
        ),
        f"{is_uncertain} OR size(uncertainty_reasons) > 0 AS needs_review",
    )
