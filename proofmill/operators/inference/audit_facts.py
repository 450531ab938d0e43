"""Strict parsing and validation of the facts a model extracts from tender documents."""

from pyspark.sql import DataFrame

from proofmill.functions.json_values import (
    as_boolean,
    as_number,
    as_string,
    fields,
    is_json,
    starts_like_json_object,
)
from proofmill.functions.sql import evaluate_once, first_match, is_in, quoted, struct_of
from proofmill.functions.text import (
    blank,
    normalize_whitespace,
    matches,
    trim_whitespace,
)
from proofmill.operators.quality import require_empty

DOCUMENT_TYPES = ("recommendation_record", "committee_minutes")

# Placeholders that echo the prompt instead of quoting the document.
_PLACEHOLDER_QUOTES = ("n/a", "unknown", "原文", "图片原文", "证据原文")

_FIELD_PARSERS = {
    "document_type": as_string,
    "expert_id": lambda value: f"upper({normalize_whitespace(as_string(value))})",
    "supplier_name": lambda value: normalize_whitespace(as_string(value)),
    "recommended": as_boolean,
    "participated": as_boolean,
    "recused": as_boolean,
    "evidence_quote": lambda value: normalize_whitespace(as_string(value)),
    "confidence": as_number,
}
FACT_COLUMNS = tuple(_FIELD_PARSERS)


def validate_audit_facts(responses: DataFrame) -> DataFrame:
    """Add `valid`, the first `violation`, and the normalised fact columns (null for invalid responses).

    A response must be a single JSON object, optionally in a json code fence, with each fact key exactly
    once and no other keys. The document type determines which facts are required and which must be null.
    """
    fence_pattern = quoted(r"(?is)\A```json[ \t]*\r?\n(.*?)\r?\n```\z")
    json_expr = (
        f"regexp_replace({trim_whitespace('raw_response')}, {fence_pattern}, '$1')"
    )
    parsed_fields = struct_of(
        **{name: parser(f"reply.{name}") for name, parser in _FIELD_PARSERS.items()}
    )
    expected_keys = ", ".join(map(quoted, sorted(FACT_COLUMNS)))
    is_placeholder = is_in("lower(read.evidence_quote)", _PLACEHOLDER_QUOTES)
    violation_expr = first_match(
        {
            "no_reply": "raw_response IS NULL",
            "not_one_json_object": f"NOT ({starts_like_json_object('json')} AND {is_json('json')})",
            "wrong_keys": f"sort_array(json_object_keys(json)) != array({expected_keys})",
            "unknown_document_type": f"NOT {is_in('read.document_type', DOCUMENT_TYPES)}",
            "bad_expert_id": f"NOT {matches('read.expert_id', 'EXP-[0-9]{3}')}",
            "bad_quote": f"{blank('read.evidence_quote')} OR {is_placeholder}",
            "bad_confidence": "(read.confidence BETWEEN 0 AND 1) IS NOT TRUE",
            "bad_recommendation": f"""read.document_type = 'recommendation_record' AND (
                {blank('read.supplier_name')} OR read.recommended IS NULL
                OR NOT is_variant_null(reply.participated) OR NOT is_variant_null(reply.recused))""",
            "bad_minutes": """read.document_type = 'committee_minutes' AND (
                read.participated IS NULL OR read.recused IS NULL
                OR NOT is_variant_null(reply.supplier_name) OR NOT is_variant_null(reply.recommended))""",
        }
    )
    validated = evaluate_once(
        responses,
        json=json_expr,
        reply=fields("json", _FIELD_PARSERS),
        read=parsed_fields,
        violation=violation_expr,
    )
    return validated.selectExpr(
        *responses.columns,
        "violation IS NULL AS valid",
        "violation",
        *(
            f"if(valid, read.{name}, NULL) AS {name}"
            for name in FACT_COLUMNS
            if name != "confidence"
        ),
        "if(valid, round(read.confidence, 4), NULL) AS confidence",
    )


def require_valid_facts(facts: DataFrame) -> None:
    """Raise an error if any response is invalid."""
    require_empty(
        facts.filter("NOT valid").select("response_id", "violation"),
        "some audit replies are invalid",
    )
