"""Aggregate expert-supplier history to reveal patterns across tenders."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs
from proofmill.operators.audit.findings import UNRECUSED_RULE
from proofmill.operators.audit.scores import (
    compute_award_impact,
    compute_score_deviation,
)
from proofmill.operators.quality import union_by_name


def build_expert_supplier_history(
    staged_scores: DataFrame, findings: DataFrame
) -> DataFrame:
    """Aggregate tender counts, score bias, award impact and conflicts per expert-supplier pair with peer scores.

    All three event types share one shuffle with partial aggregation, so experts on many panels do not cause skew.
    """
    changed_awards = compute_award_impact(staged_scores).filter("award_changed")
    unrecused_findings = findings.filter(f"rule_id = '{UNRECUSED_RULE}'")
    events = union_by_name(
        compute_score_deviation(staged_scores),
        changed_awards.selectExpr(
            "expert_id", "computed_winner AS supplier_id", "award_changed"
        ),
        unrecused_findings.selectExpr(
            "subject_id AS expert_id", "supplier_id", "rule_id"
        ),
    )
    history = events.groupBy("expert_id", "supplier_id").agg(
        *exprs(
            "count(score_delta) AS tender_count",
            "count_if(reaches_threshold) AS biased_tenders",
            "double(sum(CAST(score_delta AS DECIMAL(7, 4)))) AS total_score_delta",
            "max(score_delta) AS max_score_delta",
            "count(award_changed) AS decided_awards",
            "count(rule_id) AS conflict_findings",
        )
    )
    return history.filter("tender_count > 0")
