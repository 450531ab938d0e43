"""Queries on tenders, their panel scores and their evidence."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.audit import checks, conflicts, findings, history, scores
from proofmill.operators.digests import filter_differing_buckets
from proofmill.operators.quality import diff_values
from proofmill.scratch import materialize
from proofmill.sources.tables import (
    AUDIT_PROJECTS,
    EXPERT_SCORES,
    MODEL_RESPONSES,
    OCR_LINES,
    STORED_OBJECTS,
)


def _load_checked_projects(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_projects(
        AUDIT_PROJECTS.load(spark, folder), EXPERT_SCORES.load(spark, folder)
    )


def _load_staged_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scores.stage_scores(
        EXPERT_SCORES.load(spark, folder), AUDIT_PROJECTS.load(spark, folder)
    )


def _load_evidence_files(spark: SparkSession, folder: str) -> DataFrame:
    valid_projects_df = _load_checked_projects(spark, folder).filter("valid")
    return conflicts.validate_evidence(
        valid_projects_df,
        STORED_OBJECTS.load(spark, folder),
        OCR_LINES.load(spark, folder),
    )


def check_score_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tender's validation failures for suppliers, scores, declared winner and evidence locators."""
    return _load_checked_projects(spark, folder).select(
        "project_id", "valid", "violations"
    )


def stage_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid scores enriched with each supplier's canonical name and aliases."""
    return _load_staged_scores(spark, folder).drop("score_bias_threshold")


def score_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's deviation from the other experts' mean for the same supplier."""
    return scores.compute_score_deviation(_load_staged_scores(spark, folder))


def award_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tender's leave-one-out winners to identify experts whose scores changed the award."""
    return scores.compute_award_impact(_load_staged_scores(spark, folder))


def evidence_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build one fact-extraction request per legible scan of a valid tender."""
    return conflicts.build_evidence_requests(_load_evidence_files(spark, folder)).drop(
        "object_key"
    )


def conflict_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract facts from the accepted model response for each tender scan."""
    return conflicts.extract_conflict_facts(
        evidence_requests(spark, folder), MODEL_RESPONSES.load(spark, folder)
    )


def audit_files_without_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Report audit coverage gaps: scans of valid tenders that yielded no facts, with the reason."""
    files_df = materialize(_load_evidence_files(spark, folder), "files")
    facts_df = conflicts.extract_conflict_facts(
        conflicts.build_evidence_requests(files_df), MODEL_RESPONSES.load(spark, folder)
    )
    return conflicts.find_files_without_facts(files_df, facts_df)


def conflict_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Match experts' supplier recommendations to the committee minutes."""
    return conflicts.detect_conflict_signals(
        conflict_facts(spark, folder), AUDIT_PROJECTS.load(spark, folder)
    )


def audit_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report failures to recuse, biased scores, and awards changed by an expert with a conflict of interest."""
    signals_df = conflict_signals(spark, folder)
    metrics_df = findings.compute_conflict_metrics(
        signals_df,
        _load_staged_scores(spark, folder),
        AUDIT_PROJECTS.load(spark, folder),
    )
    return findings.audit_findings(metrics_df)


def expert_supplier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each expert favoured a supplier, decided its award or failed to recuse in valid tenders."""
    valid_projects_df = _load_checked_projects(spark, folder).filter("valid")
    staged_scores_df = materialize(
        scores.stage_scores(EXPERT_SCORES.load(spark, folder), valid_projects_df),
        "scores",
    )
    return history.build_expert_supplier_history(
        staged_scores_df, audit_findings(spark, folder)
    )


def diff_expected_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Return tenders whose top-scored suppliers do not exactly match the declared winner."""
    expected_df = AUDIT_PROJECTS.load(spark, folder).selectExpr(
        "project_id", "original_winner_supplier_id AS supplier_id"
    )
    actual_df = materialize(
        scores.get_top_scored_suppliers(EXPERT_SCORES.load(spark, folder)), "winners"
    )
    expected_df, actual_df = filter_differing_buckets(
        expected_df, actual_df, ["project_id"]
    )
    diff_df = diff_values(actual_df, expected_df, ["project_id"], "supplier_id")
    return diff_df.toDF(
        "project_id", "difference", "expected_supplier_id", "actual_supplier_ids"
    )
