"""Compute each score's deviation from the peer mean and each expert's impact on the award.

Leave-one-out results are derived from sums and counts, avoiding a self-join of experts or a cross
join with suppliers they did not score. Sums use decimals, which makes ties and rounding independent
of the order in which partitions are merged.
"""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs
from proofmill.operators.distribution import skew_safe_join

EXACT_SCORE = "try_cast(score AS DECIMAL(24, 15))"

_IN_RANGE = "score BETWEEN 0 AND 100"
_BID_KEY = ["project_id", "supplier_id"]


def stage_scores(scores: DataFrame, projects: DataFrame) -> DataFrame:
    """Keep in-range scores for listed suppliers, adding the supplier's first entry and the bias threshold."""
    first_entry_expr = "min(struct(position, supplier.supplier_name, supplier.aliases, score_bias_threshold)) AS entry"
    suppliers = (
        projects.selectExpr(
            "project_id",
            "score_bias_threshold",
            "posexplode(suppliers) AS (position, supplier)",
        )
        .groupBy("project_id", "supplier.supplier_id")
        .agg(*exprs(first_entry_expr))
    )
    return skew_safe_join(
        scores.filter(_IN_RANGE), suppliers, _BID_KEY, "inner"
    ).select(
        "project_id",
        "expert_id",
        "supplier_id",
        "expert_name",
        "entry.supplier_name",
        "entry.aliases",
        "score",
        "entry.score_bias_threshold",
    )


def _aggregate_scores(staged_scores: DataFrame) -> DataFrame:
    return staged_scores.groupBy(*_BID_KEY).agg(
        *exprs(f"sum({EXACT_SCORE}) AS total", "count(*) AS votes")
    )


def _with_peer_mean(staged_scores: DataFrame, totals: DataFrame) -> DataFrame:
    peer_mean_expr = f"try_divide(CAST(total - {EXACT_SCORE} AS DECIMAL(34, 15)), votes - 1) AS peer_mean"
    return skew_safe_join(staged_scores, totals, _BID_KEY, "inner").selectExpr(
        "*", peer_mean_expr
    )


def compute_score_deviation(staged_scores: DataFrame) -> DataFrame:
    """Compare each score with the other experts' mean for that supplier, dropping scores without peers."""
    return _with_peer_mean(
        staged_scores, _aggregate_scores(staged_scores).filter("votes > 1")
    ).selectExpr(
        "project_id",
        "expert_id",
        "supplier_id",
        "score AS expert_score",
        "double(round(peer_mean, 4)) AS peer_average",
        f"double(round({EXACT_SCORE} - peer_mean, 4)) AS score_delta",
        "score_delta >= score_bias_threshold AS reaches_threshold",
    )


def compute_award_impact(staged_scores: DataFrame) -> DataFrame:
    """Compute the winner by mean score with and without each expert, breaking ties by smallest supplier ID.

    With an expert excluded, the winner is either a supplier they scored, ranked by its peer mean, or the
    top-ranked supplier they did not score. Window partitions and collected lists are bounded by a
    project's supplier list, which already fits in a single input row.
    """
    rank_window = (
        "OVER (PARTITION BY project_id ORDER BY total / votes DESC, supplier_id)"
    )
    ranked_bids = _aggregate_scores(staged_scores).selectExpr(
        "*",
        "struct(-(total / votes) AS cost, supplier_id) AS offer",
        f"row_number() {rank_window} AS rank",
        f"first(struct(-(total / votes) AS cost, supplier_id)) {rank_window} AS winner",
    )
    per_expert = (
        _with_peer_mean(staged_scores, ranked_bids)
        .groupBy("project_id", "expert_id", "winner")
        .agg(
            *exprs(
                "min(struct(-peer_mean AS cost, supplier_id)) FILTER (WHERE votes > 1) AS best_scored",
                "size(filter(sort_array(collect_list(rank)), (taken, at) -> taken = at + 1)) + 1 AS rank",
            )
        )
    )
    return (
        skew_safe_join(
            per_expert,
            ranked_bids.selectExpr("project_id", "rank", "offer AS best_unscored"),
            ["project_id", "rank"],
        )
        .selectExpr("*", "least(best_scored, best_unscored) AS without")
        .filter("without IS NOT NULL")
        .selectExpr(
            "project_id",
            "expert_id",
            "winner.supplier_id AS computed_winner",
            "double(round(-winner.cost, 4)) AS winner_average",
            "without.supplier_id AS winner_without_expert",
            "double(round(-without.cost, 4)) AS average_without_expert",
            "winner.supplier_id != without.supplier_id AS award_changed",
        )
    )


def get_top_scored_suppliers(scores: DataFrame) -> DataFrame:
    """Return each project's top suppliers by mean in-range score, including ties and unlisted suppliers."""
    mean_scores = (
        scores.filter(_IN_RANGE)
        .groupBy(*_BID_KEY)
        .agg(*exprs(f"avg({EXACT_SCORE}) AS mean"))
    )
    max_means = mean_scores.groupBy("project_id").agg(*exprs("max(mean) AS mean"))
    return skew_safe_join(
        mean_scores, max_means, ["project_id", "mean"], "left_semi"
    ).select(*_BID_KEY)
