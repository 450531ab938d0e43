"""Build and validate audit findings and per-project summaries."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs, first_match, is_in, quoted, struct_of
from proofmill.functions.text import blank
from proofmill.operators.audit.scores import (
    compute_award_impact,
    compute_score_deviation,
)
from proofmill.operators.quality import (
    count_duplicate_keys,
    count_unmatched_keys,
    count_violations,
    union_by_name,
)
from proofmill.scratch import materialize

UNRECUSED_RULE = "EXP-001-conflict-not-recused"

# Rules evaluated for each unrecused conflict: SQL expressions for the condition and the finding's columns.
_RULES = {
    UNRECUSED_RULE: {
        "applies": "true",
        "severity": "'high'",
        "subject_type": "'expert'",
        "metric_name": "'recused'",
        "metric_value": "0D",
        "threshold_value": "1D",
        "finding_summary": (
            "concat(flagged_expert_id, ' recommended ', related_supplier_name, ' and still scored the tender.')"
        ),
        "evidence_file_ids": "array(recommendation_file_id, minutes_file_id)",
        "recommended_action": "'Establish why the expert did not stand aside.'",
    },
    "EXP-002-score-bias": {
        "applies": "reaches_threshold",
        "severity": "'medium'",
        "subject_type": "'expert'",
        "metric_name": "'score_delta_points'",
        "metric_value": "score_delta",
        "threshold_value": "score_bias_threshold",
        "finding_summary": (
            "concat(flagged_expert_id, ' scored that supplier ', score_delta, ' points above the others.')"
        ),
        "evidence_file_ids": "array(recommendation_file_id)",
        "recommended_action": "'Ask the expert for the grounds of the score and compare them with the bid.'",
    },
    "EXP-003-award-impact": {
        "applies": "award_changed",
        "severity": "'high'",
        "subject_type": "'project'",
        "metric_name": "'winner_changed_without_expert'",
        "metric_value": "1D",
        "threshold_value": "1D",
        "finding_summary": "concat('Without ', flagged_expert_id, ', the award goes to ', winner_without_expert, '.')",
        "evidence_file_ids": "array(recommendation_file_id, minutes_file_id)",
        "recommended_action": "'Hold the award and have an independent panel score the bids.'",
    },
}

_CONFIDENCE = "least(recommendation_confidence, minutes_confidence)"


def compute_conflict_metrics(
    signals: DataFrame, staged_scores: DataFrame, projects: DataFrame
) -> DataFrame:
    """Add score deviation and award impact, keeping signals where the expert and a peer both scored the supplier.

    Only the scores of flagged projects are analysed.
    """
    signals = materialize(signals, "signals")
    staged_scores = staged_scores.join(
        signals.select("project_id"), "project_id", "left_semi"
    )
    rename_map = {
        "expert_id": "flagged_expert_id",
        "supplier_id": "related_supplier_id",
    }
    return (
        signals.join(
            projects.select("project_id", "score_bias_threshold", "ai_min_confidence"),
            "project_id",
        )
        .join(
            compute_score_deviation(staged_scores).withColumnsRenamed(rename_map),
            ["project_id", *rename_map.values()],
        )
        .join(
            compute_award_impact(staged_scores).withColumnsRenamed(rename_map),
            ["project_id", "flagged_expert_id"],
        )
        .selectExpr(
            "*",
            f"{_CONFIDENCE} AS confidence",
            "confidence >= ai_min_confidence AS trusted",
        )
    )


def audit_findings(metrics: DataFrame) -> DataFrame:
    """Return one finding per matching rule where an expert recommended a supplier, scored, and did not recuse."""
    rule_structs = ", ".join(
        struct_of(rule_id=quoted(rule_id), **columns)
        for rule_id, columns in _RULES.items()
    )
    return (
        metrics.filter("trusted AND recommended AND participated AND NOT recused")
        .selectExpr("*", f"inline(array({rule_structs}))")
        .filter("applies")
        .selectExpr(
            "concat(project_id, ':', rule_id) AS finding_id",
            "project_id",
            "rule_id",
            "severity",
            "subject_type",
            "if(subject_type = 'project', project_id, flagged_expert_id) AS subject_id",
            "related_supplier_id AS supplier_id",
            "metric_name",
            "metric_value",
            "threshold_value",
            "finding_summary",
            "evidence_file_ids",
            "recommended_action",
            "confidence",
        )
    )


def _count_findings(findings: DataFrame) -> DataFrame:
    count_exprs = exprs(
        "count(*) AS finding_count",
        "count_if(severity = 'high') AS high_severity_count",
    )
    return findings.groupBy("project_id").agg(*count_exprs)


def build_audit_summaries(
    projects: DataFrame, metrics: DataFrame, findings: DataFrame
) -> DataFrame:
    """Build one summary per valid project. Projects with missing or low-confidence facts never pass."""
    status_expr = first_match(
        {
            "insufficient_evidence": "trusted IS NOT TRUE",
            "review_required": "finding_count > 0",
        },
        "passed",
    )
    return (
        projects.join(metrics, "project_id", "left")
        .join(_count_findings(findings), "project_id", "left")
        .selectExpr(
            "project_id",
            "title",
            f"{status_expr} AS status",
            "coalesce(finding_count, 0) AS finding_count",
            "coalesce(high_severity_count, 0) AS high_severity_count",
            "original_winner_supplier_id",
            "winner_without_expert AS winner_without_flagged_expert",
            "flagged_expert_id",
        )
    )


def check_audit_outputs(
    findings: DataFrame, summaries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Count data quality violations in the findings and summaries of the valid `projects` before publishing."""
    findings_with_files = findings.join(
        projects.selectExpr("project_id", "evidence_files.file_id AS known_files"),
        "project_id",
        "left",
    )
    finding_checks = {
        "bad_finding_id": "NOT finding_id <=> concat(project_id, ':', rule_id) OR finding_id IS NULL",
        "unknown_finding_value": f"""NOT ({is_in('rule_id', _RULES)} AND {is_in('severity', ('high', 'medium'))}
            AND {is_in('subject_type', ('expert', 'project'))})""",
        "blank_finding_text": blank(
            "subject_id",
            "supplier_id",
            "metric_name",
            "finding_summary",
            "recommended_action",
        ),
        "bad_confidence": "(confidence BETWEEN 0 AND 1) IS NOT TRUE",
        "unknown_evidence": """(array_size(evidence_file_ids) > 0
            AND array_size(array_except(evidence_file_ids, known_files)) = 0) IS NOT TRUE""",
    }
    summaries_with_counts = summaries.join(
        _count_findings(findings).toDF("project_id", "found", "found_high"),
        "project_id",
        "left",
    )
    summary_checks = {
        "unknown_status": f"NOT {is_in('status', ('insufficient_evidence', 'review_required', 'passed'))}",
        "counts_disagree": (
            "NOT (finding_count <=> coalesce(found, 0) AND high_severity_count <=> coalesce(found_high, 0))"
        ),
        "status_disagrees": "(status = 'review_required') != (found IS NOT NULL)",
    }
    return union_by_name(
        count_violations(findings_with_files, finding_checks),
        count_duplicate_keys(findings, ["finding_id"], "duplicate_finding_id"),
        count_violations(summaries_with_counts, summary_checks),
        count_unmatched_keys(
            summaries, projects, "project_id", "not_one_summary_per_project"
        ),
    )
