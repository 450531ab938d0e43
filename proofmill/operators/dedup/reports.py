"""Deduplication summary reports. Document pairs are counted from set pairs without being enumerated."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs, pair_count, quoted
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.dedup.twins import PairCensus
from proofmill.operators.distribution import skew_safe_join, paginate
from proofmill.operators.quality import union_by_name

INSPECTED_COLUMNS = ("crawled_at", "source", "domain", "warc_record_id", "capture_url")
"""The document columns a corpus needs to support all of these reports."""

_ALL_PAIRS_FACET = {"any": "''"}
_SCORE_COLUMNS = ("shingle_jaccard", "signature_overlap")


def count_agreeing_pairs(census: PairCensus, facets: Mapping[str, str]) -> DataFrame:
    """For each facet expression, count the document pairs with the same non-null value on both sides.

    A set with n such documents contributes n(n-1)/2 pairs, and a set pair the product of its two counts.
    A group of equivalent sets (same `twin_key`) contributes all its document pairs except exact copies.
    Returns partial counts to be summed: `facet`, `value`, `pairs` and the set pair's scores.
    """
    equivalence_key = ["twin_key"] if "twin_key" in census.members.columns else []
    stack_args = ", ".join(f"{quoted(name)}, {value}" for name, value in facets.items())
    counts = (
        census.members.filter("set_key IS NOT NULL")
        .selectExpr(
            "set_key",
            *equivalence_key,
            f"stack({len(facets)}, {stack_args}) AS (facet, value)",
        )
        .filter("facet IS NOT NULL AND value IS NOT NULL")
        .groupBy("set_key", *equivalence_key, "facet", "value")
        .agg(*exprs("count(*) AS documents", f"{pair_count('count(*)')} AS copy_pairs"))
    )
    within_sets = counts.filter("copy_pairs > 0").selectExpr(
        "facet",
        "value",
        "copy_pairs AS pairs",
        "1D AS shingle_jaccard",
        "1D AS signature_overlap",
    )
    if equivalence_key:
        counts = counts.groupBy(*equivalence_key, "facet", "value").sum(
            "documents", "copy_pairs"
        )

    right_key = ["right_set", "facet", "value"]
    left_counts = counts.toDF("left_set", "facet", "value", "lefts", "left_copy_pairs")
    right_counts = counts.toDF(*right_key, "rights", "right_copy_pairs")
    across_sets = skew_safe_join(
        skew_safe_join(census.set_pairs, left_counts, "left_set", "inner"),
        right_counts,
        right_key,
        "inner",
    )
    pairs_expr = f"if(left_set = right_set, {pair_count('lefts')} - left_copy_pairs, lefts * rights) AS pairs"
    return union_by_name(within_sets, across_sets.selectExpr("*", pairs_expr)).select(
        *within_sets.columns
    )


def _sum_pairs_where(condition: str) -> str:
    return f"coalesce(sum(pairs) FILTER (WHERE {condition}), 0)"


# Above 2^32 documents, the number of possible pairs overflows a 64-bit integer.
_POSSIBLE_PAIRS = "CAST(CAST(count(doc_id) AS DECIMAL(19, 0)) * (count(doc_id) - 1) / 2 AS DECIMAL(38, 0))"
_PAIR_SPACE = "(document_rows * (document_rows - 1D) / 2)"
_REDUCTION_RATIO = f"coalesce(round(try_divide({_PAIR_SPACE} - candidate_pair_rows, {_PAIR_SPACE}), 4), 0)"


def duplicate_summary(duplicates: PairCensus) -> DataFrame:
    """Return one row of duplicate pair counts: exact or near, within or across WARC records, and across URLs."""
    facets = {
        **_ALL_PAIRS_FACET,
        "both_records": "if(warc_record_id != '', '', NULL)",
        "same_record": "nullif(warc_record_id, '')",
        "both_urls": "if(capture_url != '', '', NULL)",
        "same_url": "nullif(capture_url, '')",
    }
    total = {name: _sum_pairs_where(f"facet = '{name}'") for name in facets}
    exact = _sum_pairs_where("facet = 'any' AND shingle_jaccard = 1")
    return count_agreeing_pairs(duplicates, facets).agg(
        *exprs(
            f"{total['any']} AS duplicate_pair_rows",
            f"{exact} AS exact_duplicate_pair_rows",
            f"{total['any']} - {exact} AS near_duplicate_pair_rows",
            f"{total['same_record']} AS within_warc_pair_rows",
            f"{total['both_records']} - {total['same_record']} AS cross_warc_pair_rows",
            f"{total['both_urls']} - {total['same_url']} AS cross_url_pair_rows",
        )
    )


def domain_summary(candidates: PairCensus, settings: DedupSettings) -> DataFrame:
    """Count the possible, candidate and duplicate pairs within each domain."""
    pairs = count_agreeing_pairs(candidates, {"same_domain": "domain"})
    return (
        union_by_name(
            pairs.withColumnRenamed("value", "domain"),
            candidates.documents.select("domain", "doc_id"),
        )
        .groupBy("domain")
        .agg(
            *exprs(
                "count(doc_id) AS document_rows",
                f"{_POSSIBLE_PAIRS} AS possible_pair_rows",
                f"{_sum_pairs_where('true')} AS candidate_pair_rows",
                f"{_sum_pairs_where(f'shingle_jaccard >= {settings.threshold}D')} AS duplicate_pair_rows",
            )
        )
        .selectExpr("*", f"{_REDUCTION_RATIO} AS candidate_reduction_ratio")
    )


def candidate_summary(
    candidates: PairCensus, budget_report: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return one row with the reduction ratio achieved by banding and the same-domain and cross-domain pair counts."""
    facets = {
        **_ALL_PAIRS_FACET,
        "both_domains": "if(domain IS NULL, NULL, '')",
        "same_domain": "domain",
    }
    candidate_counts = {name: _sum_pairs_where(f"facet = '{name}'") for name in facets}
    duplicate_counts = {
        name: _sum_pairs_where(
            f"facet = '{name}' AND shingle_jaccard >= {settings.threshold}D"
        )
        for name in facets
    }
    totals = union_by_name(
        count_agreeing_pairs(candidates, facets),
        candidates.documents.select("doc_id"),
        budget_report,
    ).agg(
        *exprs(
            "count(doc_id) AS document_rows",
            f"{_POSSIBLE_PAIRS} AS possible_pair_rows",
            f"{candidate_counts['any']} AS candidate_pair_rows",
            f"{duplicate_counts['any']} AS duplicate_pair_rows",
            f"{candidate_counts['same_domain']} AS same_domain_candidates",
            f"{candidate_counts['both_domains']} - {candidate_counts['same_domain']} AS cross_domain_candidates",
            f"{duplicate_counts['same_domain']} AS same_domain_duplicates",
            f"{duplicate_counts['both_domains']} - {duplicate_counts['same_domain']} AS cross_domain_duplicates",
            "max(candidate_pair_slots) AS candidate_pair_slots",
        )
    )
    return totals.selectExpr(
        *totals.columns[:4],
        f"{_REDUCTION_RATIO} AS candidate_reduction_ratio",
        *totals.columns[4:],
    )


def dedup_metrics(clusters: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return one row with removed and retained document counts and the expected banding recall at the threshold."""
    totals = clusters.agg(
        *exprs(
            "coalesce(sum(cluster_size), 0) AS document_rows",
            "count(*) AS cluster_count",
            "count_if(cluster_size = 1) AS singleton_cluster_rows",
            "count_if(cluster_size > 1) AS duplicate_cluster_rows",
            "coalesce(max(cluster_size), 0) AS max_cluster_size",
        )
    )
    return totals.selectExpr(
        "*",
        "document_rows - cluster_count AS removed_document_rows",
        "coalesce(round(try_divide(cluster_count, document_rows), 4), 0) AS retained_ratio",
        f"round({settings.candidate_chance(f'{settings.threshold}D')}, 6) AS recall_at_threshold",
    )


def link_totals(set_pairs: DataFrame) -> DataFrame:
    """Aggregate weighted set pairs by their left `set_key` into total document `pairs` and minimum scores."""
    min_scores = (f"min({name}) AS {name}" for name in _SCORE_COLUMNS)
    return set_pairs.groupBy(*exprs("left_set AS set_key")).agg(
        *exprs("sum(pairs) AS pairs", *min_scores)
    )


def cluster_inspection(
    assignments: DataFrame, totals: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Report each multi-document cluster's members, distinct origin counts and minimum scores from `link_totals`.

    If `page_size` is set, larger clusters span multiple rows, numbered by `page`, each listing at most
    that many members, in order, and their URLs. All other columns describe the whole cluster.
    """
    members = assignments.filter("cluster_size > 1")
    distinct_counts = members.groupBy("cluster_id").agg(
        *exprs(
            "count(DISTINCT source) AS source_count",
            "count(DISTINCT domain) AS domain_count",
            "count(DISTINCT nullif(warc_record_id, '')) AS warc_record_count",
        )
    )
    copy_pairs = members.groupBy("cluster_id", "set_key").agg(
        *exprs(f"{pair_count('count(*)')} AS copy_pairs")
    )
    min_scores = (
        f"coalesce(min({name}), 1D) AS weakest_{name}" for name in _SCORE_COLUMNS
    )
    edge_stats = (
        copy_pairs.join(totals, "set_key", "left")
        .groupBy("cluster_id")
        .agg(
            *exprs(
                "sum(copy_pairs + coalesce(pairs, 0)) AS duplicate_edge_rows",
                *min_scores,
            )
        )
    )
    group_keys = ["cluster_id", "page", "cluster_size", "representative_doc_id"]
    member_lists = (
        paginate(members, "cluster_id", ["doc_id"], page_size)
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sort_array(collect_list(doc_id)) AS member_doc_ids",
                "sort_array(collect_set(nullif(capture_url, ''))) AS member_capture_urls",
            )
        )
    )
    pages = skew_safe_join(
        member_lists,
        distinct_counts.join(edge_stats, "cluster_id"),
        "cluster_id",
        "inner",
    ).select(
        *group_keys,
        *distinct_counts.columns[1:],
        "member_doc_ids",
        "member_capture_urls",
        *edge_stats.columns[1:],
    )
    return pages if page_size else pages.drop("page")


def audit_recall(
    true_pairs: PairCensus, duplicates: PairCensus, settings: DedupSettings
) -> DataFrame:
    """Count the true, expected and found pairs in each 0.1-wide similarity bin, from the threshold up."""
    bins = range(int(settings.threshold * 10), 11)
    when_clauses = " ".join(
        f"WHEN shingle_jaccard >= {index / 10}D THEN {index}"
        for index in reversed(bins)
    )
    bin_expr = f"CASE {when_clauses} END AS jaccard_tenth"
    ground_truth = count_agreeing_pairs(true_pairs, _ALL_PAIRS_FACET).selectExpr(
        bin_expr,
        "pairs AS true_pairs",
        f"pairs * {settings.candidate_chance('shingle_jaccard')} AS expected_pairs",
    )
    found = count_agreeing_pairs(duplicates, _ALL_PAIRS_FACET).selectExpr(
        bin_expr, "pairs AS found_pairs"
    )
    all_bins = ground_truth.sparkSession.range(bins.start, bins.stop, 1, 1).selectExpr(
        "int(id) AS jaccard_tenth"
    )
    totals = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("true_pairs", "expected_pairs", "found_pairs")
    )
    return (
        union_by_name(ground_truth, found, all_bins)
        .groupBy("jaccard_tenth")
        .agg(*exprs(*totals))
    )
