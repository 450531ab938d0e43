"""Repair damage reports that have usable content but incorrect keys or types."""

from pyspark.sql import DataFrame

from proofmill.functions.json_values import as_number, parsed
from proofmill.functions.sql import EMPTY_STRING_ARRAY, evaluate_once, quoted, struct_of
from proofmill.functions.text import (
    parse_decimal,
    trim_and_drop_blanks,
    trim_whitespace,
)
from proofmill.operators.inference.damage_reports import (
    parse_boolean,
    with_parsed_response,
)

# Accepted field aliases and text values for booleans and confidence.
_FIELD_ALIASES = {
    "vehicle_visible": ("vehicle", "vehicle_present", "car_visible"),
    "target_vehicle_clear": ("target_clear", "vehicle_clear"),
    "damage_visible": ("damage", "damage_present"),
    "damaged_parts": ("damage_parts", "parts", "part"),
    "damage_types": ("damage_type", "types", "type"),
    "uncertainty_reasons": ("uncertainty", "limitations"),
    "severity_hint": ("severity",),
    "evidence_description": ("damage_description", "description"),
    "confidence": (),
}
_TRUE_WORDS = ("true", "1", "yes", "visible", "present", "clear")
_FALSE_WORDS = ("false", "0", "no", "not visible", "absent", "unclear")
_CONFIDENCE_WORDS = {
    "very high": 0.85,
    "high": 0.85,
    "medium": 0.6,
    "moderate": 0.6,
    "low": 0.35,
    "weak": 0.35,
}
_DEFAULT_CONFIDENCE = 0.5


def _first_present(*keys: str) -> str:
    """Build a SQL expression for the typed `value` and raw `text` of the first key present in the response."""
    when_clauses = (
        f"WHEN reply.{key} IS NOT NULL THEN struct(reply.{key} AS value, written.{key} AS text)"
        for key in keys
    )
    return f"CASE {' '.join(when_clauses)} END"


def _normalize_text(field: str) -> str:
    return f"lower({trim_whitespace(f'{field}.text')})"


def _parse_flag(field: str, otherwise: str) -> str:
    flag_from_text = parse_boolean(_normalize_text(field), _TRUE_WORDS, _FALSE_WORDS)
    return (
        f"coalesce({as_number(f'{field}.value')} != 0, {flag_from_text}, {otherwise})"
    )


def _parse_list(field: str) -> str:
    is_array = f"startswith(schema_of_variant({field}.value), 'ARRAY')"
    items = f"if({is_array}, {parsed(f'{field}.text', 'array<string>')}, split({field}.text, '[,;/]'))"
    return trim_and_drop_blanks(f"coalesce({items}, {EMPTY_STRING_ARRAY})")


def _parse_confidence(field: str) -> str:
    when_clauses = " ".join(
        f"WHEN {quoted(label)} THEN {score}D"
        for label, score in _CONFIDENCE_WORDS.items()
    )
    candidates = (
        as_number(f"{field}.value"),
        parse_decimal(_normalize_text(field)),
        f"CASE {_normalize_text(field)} {when_clauses} END",
    )
    return f"least(greatest(coalesce({', '.join(candidates)}, {_DEFAULT_CONFIDENCE}D), 0), 1)"


def repair_damage_reports(responses: DataFrame) -> DataFrame:
    """Extract typed findings from every response containing a JSON object, resolving aliases and coercing values."""
    keys = [key for name, aliases in _FIELD_ALIASES.items() for key in (name, *aliases)]
    parsed_responses = evaluate_once(
        with_parsed_response(responses, keys).filter("reply IS NOT NULL"),
        written=parsed("json", ", ".join(f"{key} string" for key in keys)),
        given=struct_of(
            **{
                name: _first_present(name, *aliases)
                for name, aliases in _FIELD_ALIASES.items()
            }
        ),
        given_types=_parse_list("given.damage_types"),
    )
    return parsed_responses.selectExpr(
        *responses.columns,
        f"{_parse_flag('given.vehicle_visible', otherwise='false')} AS vehicle_visible",
        f"{_parse_flag('given.target_vehicle_clear', otherwise='vehicle_visible')} AS target_vehicle_clear",
        f"{_parse_flag('given.damage_visible', otherwise='false')} AS damage_visible",
        f"{_parse_list('given.damaged_parts')} AS damaged_parts",
        "if(size(given_types) > 0, given_types, array(if(damage_visible, 'unknown', 'none_visible'))) AS damage_types",
        f"{_parse_list('given.uncertainty_reasons')} AS uncertainty_reasons",
        "coalesce(nullif(lower(given.severity_hint.text), ''), 'unknown') AS severity_hint",
        "coalesce(given.evidence_description.text, '') AS evidence_description",
        f"{_parse_confidence('given.confidence')} AS confidence",
    )
