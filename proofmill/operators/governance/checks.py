"""Integrity checks across cases, their requirements, evidence links and the asset catalog."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs, is_in
from proofmill.functions.text import blank, parse_iso_date, matches
from proofmill.operators.assets import MODALITIES
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import (
    count_duplicate_keys,
    count_violations,
    require_no_violations,
    require_non_empty,
    union_by_name,
    aggregate_checks,
)


def attach_requirements(cases: DataFrame, requirements: DataFrame) -> DataFrame:
    """Populate `required_types` from a separate table of `case_id` and `evidence_type`.

    Types that are not in `MODALITIES` are excluded; `check_sources` reports them.
    """
    required_types = (
        requirements.filter(is_in("evidence_type", MODALITIES))
        .groupBy("case_id")
        .agg(*exprs("sort_array(collect_set(evidence_type)) AS required_types"))
    )
    return skew_safe_join(cases, required_types, "case_id")


def _check_case_references(cases: DataFrame, links: DataFrame) -> DataFrame:
    """Count duplicate case IDs, links to unknown cases and links observed after the review due date.

    Links and cases are pre-aggregated by case and day to avoid join fan-out. A running total then
    gives the number of reviews due before each day's links were observed.
    """
    daily_counts = (
        union_by_name(
            cases.selectExpr(
                "case_id",
                f"{parse_iso_date('review_due_at')} AS day",
                "true AS is_case",
            ),
            links.selectExpr(
                "case_id", f"{parse_iso_date('observed_at')} AS day", "false AS is_case"
            ),
        )
        .groupBy("case_id", "day")
        .agg(
            *exprs(
                "count_if(is_case AND case_id IS NOT NULL) AS reviews",
                "count_if(NOT is_case) AS links",
            )
        )
    )
    prior_days_window = "PARTITION BY case_id ORDER BY day NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    per_case = (
        daily_counts.selectExpr(
            "*",
            f"if(day IS NULL, 0, links * sum(reviews) OVER ({prior_days_window})) AS late",
        )
        .groupBy("case_id")
        .agg(
            *exprs(
                "sum(reviews) AS reviews", "sum(links) AS links", "sum(late) AS late"
            )
        )
    )
    return aggregate_checks(
        per_case,
        {
            "duplicate_case_id": "count_if(reviews > 1)",
            "unknown_case": "sum(links) FILTER (WHERE reviews = 0)",
            "observed_after_review": "sum(late)",
        },
    )


def _check_asset_references(links: DataFrame, catalog: DataFrame) -> DataFrame:
    per_asset = (
        union_by_name(
            catalog.selectExpr("record_id AS asset_id", "true AS is_asset"),
            links.selectExpr("asset_id", "false AS is_asset"),
        )
        .groupBy("asset_id")
        .agg(
            *exprs(
                "count_if(is_asset AND asset_id IS NOT NULL) AS assets",
                "count_if(NOT is_asset) AS links",
            )
        )
    )
    return aggregate_checks(
        per_asset,
        {
            "duplicate_asset_id": "count_if(assets > 1)",
            "unknown_asset": "sum(links) FILTER (WHERE assets = 0)",
        },
    )


def check_sources(
    cases: DataFrame,
    links: DataFrame,
    catalog: DataFrame,
    requirements: DataFrame | None = None,
) -> DataFrame:
    """Count violations in the raw source tables. `requirements` defaults to each case's `required_types`."""
    orphan_counts = []
    if requirements is None:
        requirements = cases.selectExpr(
            "case_id", "explode(required_types) AS evidence_type"
        )
    else:
        orphans = skew_safe_join(
            requirements, cases.select("case_id").distinct(), "case_id", "left_anti"
        )
        orphan_counts.append(
            count_violations(orphans, {"requirement_of_unknown_case": "true"})
        )
    case_checks = {
        "empty_case_field": blank("case_id", "account_id", "business_question"),
        "invalid_review_date": f"{parse_iso_date('review_due_at')} IS NULL",
        "case_without_requirement": "required_types IS NULL OR size(required_types) = 0",
    }
    requirement_checks = {
        "empty_requirement_field": blank("case_id", "evidence_type"),
        "unsupported_requirement": f"evidence_type IS NOT NULL AND NOT {is_in('evidence_type', MODALITIES)}",
    }
    link_checks = {
        "empty_evidence_field": blank(
            "record_id", "case_id", "asset_id", "source_system", "evidence_title"
        ),
        "invalid_observation_date": f"{parse_iso_date('observed_at')} IS NULL",
        "incomplete_claim": f"{blank('claim_key')} != {blank('claim_value')}",
    }
    asset_checks = {
        "empty_asset_field": blank(
            "record_id",
            "modality",
            "source_uri",
            "license_id",
            "mime_type",
            "expected_sha256",
        ),
        "invalid_asset_sha256": f"NOT {matches('expected_sha256', '[0-9A-Fa-f]{64}')}",
    }
    return union_by_name(
        count_violations(cases, case_checks),
        count_violations(requirements, requirement_checks),
        count_duplicate_keys(
            requirements, ["case_id", "evidence_type"], "duplicate_requirement"
        ),
        count_violations(links, link_checks),
        count_duplicate_keys(links, ["record_id"], "duplicate_link_id"),
        count_violations(catalog, asset_checks),
        _check_case_references(cases, links),
        _check_asset_references(links, catalog),
        *orphan_counts,
    )


def require_valid_sources(
    cases: DataFrame,
    links: DataFrame,
    catalog: DataFrame,
    requirements: DataFrame | None = None,
) -> dict[str, int]:
    """Raise an error if `cases`, `links` or `catalog` is empty, or if any check finds a violation."""
    require_non_empty(cases=cases, links=links, catalog=catalog)
    return require_no_violations(
        check_sources(cases, links, catalog, requirements), "the evidence sources"
    )
