"""DuckDB SQL for the evidence source checks."""

from proofmill.queries.text_sql import blank, count_violations_sql, iso_date, repeated

_REQUIREMENTS = "(SELECT case_id, unnest(required_types) AS kind FROM business_cases)"
_LINK_FIELDS = ("record_id", "case_id", "asset_id", "source_system", "evidence_title")
_ASSET_FIELDS = (
    "record_id",
    "modality",
    "source_uri",
    "license_id",
    "mime_type",
    "expected_sha256",
)

CHECK_EVIDENCE_SOURCES = count_violations_sql(
    empty_case_field=f"business_cases WHERE {blank('case_id', 'account_id', 'business_question')}",
    invalid_review_date=f"business_cases WHERE {iso_date('review_due_at')} IS NULL",
    case_without_requirement="business_cases WHERE coalesce(len(required_types), 0) = 0",
    empty_requirement_field=f"{_REQUIREMENTS} WHERE {blank('case_id', 'kind')}",
    unsupported_requirement=f"{_REQUIREMENTS} WHERE kind NOT IN ('audio', 'document', 'image', 'text')",
    empty_evidence_field=f"evidence_links WHERE {blank(*_LINK_FIELDS)}",
    invalid_observation_date=f"evidence_links WHERE {iso_date('observed_at')} IS NULL",
    incomplete_claim=f"evidence_links WHERE {blank('claim_key')} <> {blank('claim_value')}",
    unknown_case="evidence_links ANTI JOIN business_cases USING (case_id)",
    unknown_asset="evidence_links ANTI JOIN media_assets ON asset_id = media_assets.record_id",
    empty_asset_field=f"media_assets WHERE {blank(*_ASSET_FIELDS)}",
    invalid_asset_sha256="media_assets WHERE NOT regexp_full_match(coalesce(expected_sha256, ''), '[0-9a-fA-F]{64}')",
    duplicate_case_id=repeated("business_cases", "case_id"),
    duplicate_link_id=repeated("evidence_links", "record_id"),
    duplicate_asset_id=repeated("media_assets", "record_id"),
    duplicate_requirement=repeated(_REQUIREMENTS, "case_id", "kind"),
    observed_after_review=f"""evidence_links JOIN business_cases USING (case_id)
        WHERE {iso_date('observed_at')} > {iso_date('review_due_at')}""",
)
