"""Queries for business case evidence."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.governance import cases, checks, evidence
from proofmill.operators.governance.withdrawal import withdrawal_impact
from proofmill.queries import ENTRIES_PER_PAGE
from proofmill.scratch import materialize
from proofmill.sources.tables import (
    BUSINESS_CASES,
    EVIDENCE_LINKS,
    MEDIA_ASSETS,
    STORED_OBJECTS,
)


def _load_asset_features(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.linked_asset_features(
        MEDIA_ASSETS.load(spark, folder),
        EVIDENCE_LINKS.load(spark, folder),
        STORED_OBJECTS.load(spark, folder),
    )


def _load_cases_and_evidence(
    spark: SparkSession, folder: str, assets: DataFrame | None = None
) -> tuple[DataFrame, ...]:
    valid_cases = evidence.get_valid_cases(BUSINESS_CASES.load(spark, folder))
    assets = _load_asset_features(spark, folder) if assets is None else assets
    return valid_cases, evidence.evidence_features(
        EVIDENCE_LINKS.load(spark, folder), valid_cases, assets
    )


def check_evidence_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count integrity violations in cases, requirements, evidence links and the asset catalog."""
    return checks.check_sources(
        *(
            table.load(spark, folder)
            for table in (BUSINESS_CASES, EVIDENCE_LINKS, MEDIA_ASSETS)
        )
    )


def linked_asset_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return assets referenced by evidence links, with their source and licence provenance."""
    return _load_asset_features(spark, folder).drop("source_uri", "content_text")


def evidence_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid evidence links enriched with asset attributes and risks."""
    _, valid_evidence = _load_cases_and_evidence(spark, folder)
    return valid_evidence.drop("age_days", "evidence_title", "license_id")


def evidence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the required evidence types missing from each case."""
    return cases.evidence_gaps(*_load_cases_and_evidence(spark, folder))


def evidence_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts with conflicting values in each case's evidence."""
    _, valid_evidence = _load_cases_and_evidence(spark, folder)
    return cases.evidence_conflicts(valid_evidence)


def evidence_conflict_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return conflicting facts with their evidence, paginated to support any amount of evidence per fact."""
    _, valid_evidence = _load_cases_and_evidence(spark, folder)
    return cases.evidence_conflicts(valid_evidence, ENTRIES_PER_PAGE)


def evidence_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each case's evidence into counts, ordered ID lists and a single context string."""
    assets = materialize(_load_asset_features(spark, folder), "assets")
    return cases.aggregate_evidence(
        _load_cases_and_evidence(spark, folder, assets)[1], assets
    )


def case_context_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full agent context for each valid case in bounded-size pages, newest evidence first."""
    assets = materialize(_load_asset_features(spark, folder), "assets")
    valid_cases, valid_evidence = _load_cases_and_evidence(spark, folder, assets)
    valid_evidence = materialize(valid_evidence, "evidence")
    rollup = cases.aggregate_evidence(
        valid_evidence, assets, page_size=ENTRIES_PER_PAGE
    )
    return cases.agent_context(
        cases.compute_case_states(valid_cases, valid_evidence), rollup
    ).selectExpr(
        "case_id",
        "page",
        f"greatest(ceil(evidence_count / {ENTRIES_PER_PAGE}), 1) AS page_count",
        *("context_id", "business_question", "review_state", "evidence_count"),
        *("evidence_ids", "asset_ids", "context_text"),
    )


def case_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return cases that are not ready, in review priority order."""
    return cases.review_queue(
        cases.compute_case_states(*_load_cases_and_evidence(spark, folder))
    )


def case_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases and evidence by review state."""
    return cases.status_summary(
        cases.compute_case_states(*_load_cases_and_evidence(spark, folder))
    )


def asset_withdrawal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how withdrawing each evidence asset would affect the gaps, conflicts and states of its cases."""
    valid_cases, valid_evidence = _load_cases_and_evidence(spark, folder)
    return withdrawal_impact(valid_cases, materialize(valid_evidence, "evidence"))
