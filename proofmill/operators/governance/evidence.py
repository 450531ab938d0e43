"""Validate cases and evidence links, and enrich links with asset features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.functions.json_values import extract_string_fields
from proofmill.functions.sql import first_match
from proofmill.functions.text import blank, parse_iso_date
from proofmill.operators.assets.payloads import get_usable_assets
from proofmill.operators.assets.profiles import ReleasePolicy, feature_records
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import flag_key_conflicts

_PROVENANCE_FIELDS = ("source_page_uri", "source_version", "license_uri")


def filter_linked_assets(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Return the catalog rows referenced by at least one link."""
    return skew_safe_join(
        catalog,
        links.selectExpr("asset_id AS record_id").distinct(),
        "record_id",
        "left_semi",
    )


def linked_asset_features(
    catalog: DataFrame,
    links: DataFrame,
    objects: DataFrame,
    policy: ReleasePolicy = ReleasePolicy(),
) -> DataFrame:
    """Profile each linked asset once, regardless of how many links reference it."""
    return to_evidence_assets(
        feature_records(
            get_usable_assets(filter_linked_assets(catalog, links), objects), policy
        )
    )


def to_evidence_assets(features: DataFrame) -> DataFrame:
    """Convert feature records to evidence assets with provenance fields and risk counts. Every risk is blocking."""
    return features.selectExpr(
        "*",
        f"{extract_string_fields('metadata_json', _PROVENANCE_FIELDS, '')} AS provenance",
    ).selectExpr(
        "record_id AS asset_id",
        "modality",
        "license_id",
        "provenance.*",
        "source_uri",
        "content_text",
        "content_sha256",
        "decision AS asset_decision",
        "risk_flags",
        "bigint(size(risk_flags)) AS risk_count",
        "bigint(size(risk_flags)) AS blocking_risk_count",
    )


def validate_cases(cases: DataFrame, every_row: bool = False) -> DataFrame:
    """Add each case's first validation error as `problem` (null if valid). See `flag_key_conflicts` for `every_row`."""
    problem_expr = first_match(
        {
            "bad_id": f"contested OR {blank('case_id')}",
            "invalid_date": f"{parse_iso_date('review_due_at')} IS NULL",
        }
    )
    return flag_key_conflicts(cases, "case_id", every_row).selectExpr(
        *cases.columns, f"{problem_expr} AS problem"
    )


def get_valid_cases(cases: DataFrame) -> DataFrame:
    """Return cases with a non-blank, non-conflicting ID and a valid `review_due_at`, parsed as a date."""
    valid_cases = validate_cases(cases).filter("problem IS NULL").drop("problem")
    return valid_cases.withColumn(
        "review_due_at", F.expr(parse_iso_date("review_due_at"))
    )


def validate_links(
    links: DataFrame, cases: DataFrame, assets: DataFrame, every_row: bool = False
) -> DataFrame:
    """Join links to valid cases' review dates and asset features, and add `problem` (null if valid)."""
    problem_expr = first_match(
        {
            "bad_id": f"contested OR {blank('record_id')}",
            "empty_field": blank("source_system", "evidence_title"),
            "incomplete_claim": f"{blank('claim_key')} != {blank('claim_value')}",
            "unusable_case": "review_due_at IS NULL",
            "invalid_date": "observed_on IS NULL",
            "observed_after_review": "observed_on > review_due_at",
            "unusable_asset": "modality IS NULL",
        }
    )
    df = flag_key_conflicts(links, "record_id", every_row).selectExpr(
        "*", f"{parse_iso_date('observed_at')} AS observed_on"
    )
    df = skew_safe_join(df, cases.select("case_id", "review_due_at"), "case_id")
    return skew_safe_join(df, assets.drop("content_text"), "asset_id").selectExpr(
        "*", f"{problem_expr} AS problem"
    )


def evidence_features(
    links: DataFrame, cases: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return the valid links of already valid `cases`, with asset features. A 'blocked' claim value adds a risk flag."""
    risk_flags = "if(lower(claim_value) = 'blocked', array_append(risk_flags, 'asserted_blocker'), risk_flags)"
    return (
        validate_links(links, cases, assets)
        .filter("problem IS NULL")
        .selectExpr(
            "record_id",
            "case_id",
            "asset_id",
            "source_system",
            "observed_on AS observed_at",
            "claim_key",
            "claim_value",
            "modality AS evidence_type",
            "asset_decision",
            f"{risk_flags} AS risk_flags",
            f"bigint(size({risk_flags})) AS risk_count",
            "datediff(review_due_at, observed_on) AS age_days",
            "evidence_title",
            "license_id",
        )
    )
