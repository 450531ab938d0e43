"""Compute the impact of withdrawing an asset on the cases that depend on it."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.governance.cases import (
    HAS_CLAIM,
    FRESH_DAYS,
    compute_case_states,
    review_state,
)
from proofmill.operators.quality import union_by_name

_SOLE_ASSET = "if(min(asset_id) = max(asset_id), min(asset_id), NULL) AS asset_id"


def _find_new_gaps(cases: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return one row per case and required evidence type that only one asset provides."""
    required = cases.selectExpr("case_id", "explode(required_types) AS evidence_type")
    single_asset_types = (
        evidence.groupBy("case_id", "evidence_type").agg(*exprs(_SOLE_ASSET)).dropna()
    )
    return single_asset_types.join(
        required, ["case_id", "evidence_type"], "left_semi"
    ).selectExpr("case_id", "asset_id", "1 AS gap")


def _find_resolved_conflicts(evidence: DataFrame) -> DataFrame:
    """Return one row per conflicting claim and asset whose removal would leave at most one distinct value."""
    key_cols = ["case_id", "claim_key"]
    claim_values = (
        evidence.filter(HAS_CLAIM)
        .groupBy(*key_cols, "claim_value")
        .agg(*exprs(_SOLE_ASSET))
    )
    value_counts = claim_values.groupBy(*key_cols, "asset_id").agg(
        *exprs("count(*) AS own_values")
    )
    conflicts = (
        value_counts.groupBy(*key_cols)
        .agg(*exprs("sum(own_values) AS all_values"))
        .filter("all_values > 1")
    )
    resolved = skew_safe_join(
        value_counts.dropna(), conflicts, key_cols, "inner"
    ).filter("all_values - own_values <= 1")
    return resolved.selectExpr("case_id", "asset_id", "1 AS conflict")


def withdrawal_by_case(
    cases: DataFrame, evidence: DataFrame, fresh_days: int = FRESH_DAYS
) -> DataFrame:
    """Return one row per case and linked asset, with the state before (`review_state`) and after (`state_without`) withdrawal.

    The state depends only on counts, so each asset's contribution is subtracted from the case totals. Recomputing
    the state per asset would be quadratic in the case's link count. `evidence` is scanned several times.
    """
    contributions = (
        union_by_name(
            evidence,
            _find_new_gaps(cases, evidence),
            _find_resolved_conflicts(evidence),
        )
        .groupBy("case_id", "asset_id")
        .agg(
            *exprs(
                "count(record_id) AS link_count",
                "count(gap) AS new_gap_count",
                "count(conflict) AS resolved_conflict_count",
                "sum(risk_count) AS own_risks",
                f"count_if(age_days > {fresh_days}) AS own_stale",
            )
        )
    )
    blocker_count = """missing_evidence_count + new_gap_count + conflict_count - resolved_conflict_count
        + risk_count - own_risks"""
    return skew_safe_join(
        contributions,
        compute_case_states(cases, evidence, fresh_days),
        "case_id",
        "inner",
    ).selectExpr(
        *contributions.drop("own_risks", "own_stale").columns,
        "review_state",
        f"{review_state(blocker_count, 'stale_evidence_count - own_stale')} AS state_without",
    )


def withdrawal_impact(
    cases: DataFrame, evidence: DataFrame, fresh_days: int = FRESH_DAYS
) -> DataFrame:
    """Aggregate withdrawal impact per asset: links, cases, new gaps, resolved conflicts and state transitions."""
    transitions = {
        "newly_blocked_count": "review_state != 'blocked' AND state_without = 'blocked'",
        "unblocked_count": "review_state = 'blocked' AND state_without != 'blocked'",
        "newly_ready_count": "review_state != 'ready' AND state_without = 'ready'",
    }
    return (
        withdrawal_by_case(cases, evidence, fresh_days)
        .groupBy("asset_id")
        .agg(
            *exprs(
                "sum(link_count) AS link_count",
                "count(*) AS case_count",
                "sum(new_gap_count) AS new_gap_count",
                "sum(resolved_conflict_count) AS resolved_conflict_count",
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in transitions.items()
                ),
            )
        )
    )
