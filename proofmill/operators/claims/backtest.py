"""Backtest recommended dispositions against human labels of claim photos."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs, first_match
from proofmill.operators.distribution import skew_safe_join

_VERDICTS = {
    "unlabelled": "count(all_see) < count(*)",
    "damage": "bool_and(all_see)",
    "no_damage": "NOT bool_or(any_sees)",
}


def aggregate_human_verdicts(materials: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate the labels of photos with valid locators into one `verdict` per claim.

    The verdict is `unlabelled` if any photo has no label, and otherwise `damage`, `no_damage` or `mixed`.
    """
    join_keys = ["claim_id", "file_id"]
    label_aggs = exprs(
        "bool_and(damage_visible) AS all_see", "bool_or(damage_visible) AS any_sees"
    )
    photo_labels = labels.groupBy(*join_keys).agg(*label_aggs)
    verdict_expr = first_match(_VERDICTS, "mixed")
    photos = materials.filter("kind = 'photo' AND locator_valid")
    return (
        skew_safe_join(photos, photo_labels, join_keys)
        .groupBy("claim_id")
        .agg(*exprs(f"{verdict_expr} AS verdict"))
    )


def backtest_dispositions(dispositions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count claims by human verdict for each disposition and reason code.

    For approvals and denials, `agreement_rate` is the fraction of labelled claims whose verdict agrees.
    """
    verdict_names = ("damage", "no_damage", "mixed", "unlabelled")
    count_exprs = (
        f"count_if(verdict = '{name}') AS {name}_claims" for name in verdict_names
    )
    agreement_count_expr = """CASE disposition WHEN 'approve_for_payment' THEN damage_claims
        WHEN 'deny_claim' THEN no_damage_claims END"""
    return (
        dispositions.join(verdicts, "claim_id", "left")
        .fillna({"verdict": "unlabelled"})
        .groupBy("disposition", "primary_reason_code")
        .agg(*exprs("count(*) AS claim_count", *count_exprs))
        .selectExpr(
            "*",
            f"try_divide({agreement_count_expr}, claim_count - unlabelled_claims) AS agreement_rate",
        )
    )
