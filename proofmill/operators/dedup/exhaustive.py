"""Exact set similarity join that uses prefix filtering to avoid comparing all pairs.

Shingles are sorted by ascending frequency. Two sets that meet the threshold must share a shingle in
their prefixes, so sets are blocked on prefix shingles and candidates are verified on the full sets.
See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs
from proofmill.operators.dedup.pairs import with_jaccard
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.distribution import skew_safe_join, tiled_join
from proofmill.operators.graph import connected_components
from proofmill.operators.quality import union_by_name
from proofmill.operators.sieve import join_with_minimal_shuffle, build_key_filter
from proofmill.scratch import materialize, materialize_with_metric

_TOLERANCE = 1e-6
"""Keeps floating-point error in the filters from ruling out a pair that is exactly at the threshold."""

_DIFFERENT_FAMILY = "l.family != r.family"


def shared_shingles(sets: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add each set's `size` and an `ordered` array of the shingles it shares with other sets, rarest first."""
    postings = join_with_minimal_shuffle(
        sketches, sets.select("row_id"), "row_id"
    ).selectExpr("row_id", "size(shingles) AS size", "explode(shingles) AS shingle")
    shingle_counts = (
        postings.groupBy("shingle")
        .agg(*exprs("count(*) AS holders"))
        .filter("holders > 1")
    )
    shingle_counts = materialize(shingle_counts, "shared-shingles")
    return (
        skew_safe_join(
            build_key_filter(postings, shingle_counts.select("shingle")).passed(
                postings
            ),
            shingle_counts,
            "shingle",
            "inner",
        )
        .groupBy("row_id", "size")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS ordered"
            )
        )
        .join(sets, "row_id")
    )


def build_prefix_blocks(
    sets: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Assign each of `sets` (row_id, scopes) to one block per scope and prefix shingle.

    Only sets with a scope in common share a `block`. `remaining` counts a set's shingles from this one
    onward, an upper bound on the overlap of a pair whose first common shingle is this one. The smaller
    set of a pair has a stricter bound, so only rows with `is_left` may take that side of the join.
    """
    # Shingles unique to one set would sort first and can never match, so they are omitted.
    prefix_length = f"greatest(size(ordered) - int(ceil({threshold}D * size - {_TOLERANCE})) + 1, 0)"
    blocks = (
        shared_shingles(sets, sketches)
        .selectExpr(
            "*",
            f"posexplode(slice(ordered, 1, {prefix_length})) AS (position, shingle)",
        )
        .selectExpr(
            "row_id",
            "size",
            "size(ordered) - position AS remaining",
            "shingle",
            "explode(scopes) AS scope",
        )
        .selectExpr(
            "struct(scope, shingle) AS block",
            "row_id",
            "size",
            "remaining",
            f"remaining >= {2 * threshold / (1 + threshold)}D * size - {_TOLERANCE} AS is_left",
            "true AS is_right",
        )
    )
    return materialize(blocks, "blocks")


def _with_block_sizes(blocks: DataFrame) -> DataFrame:
    """Drop blocks that cannot produce a pair, and add row counts for both sides and an `anchor` member."""
    sizes = blocks.groupBy("block").agg(
        *exprs(
            "count(*) AS block_rows",
            "count_if(is_left) AS left_rows",
            "count_if(is_right) AS right_rows",
            "min(row_id) FILTER (WHERE is_left) AS anchor",
        )
    )
    return skew_safe_join(
        blocks,
        sizes.filter("block_rows > 1 AND left_rows > 0 AND right_rows > 0"),
        "block",
        "inner",
    )


def _generate_candidates(
    blocks: DataFrame, threshold: float, extra_condition: str = "true"
) -> DataFrame:
    """Return pairs in each block with enough remaining shingles to meet the threshold, smaller set on the left."""
    min_overlap = f"{threshold / (1 + threshold)}D * (l.size + r.size) - {_TOLERANCE}"
    return (
        tiled_join(
            blocks.filter("is_left"), blocks.filter("is_right"), ["block"], "row_id"
        )
        .filter(
            f"(l.size, l.row_id) < (r.size, r.row_id) AND least(l.remaining, r.remaining) >= {min_overlap}"
        )
        .filter(extra_condition)
        .selectExpr("l.row_id AS left_row", "r.row_id AS right_row")
    )


def _verify_candidates(
    candidates: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Score each distinct candidate pair and keep those whose exact Jaccard similarity meets the threshold."""
    pairs = candidates.distinct()
    for side in ("left", "right"):
        side_shingles = sketches.selectExpr(
            f"row_id AS {side}_row",
            f"set_key AS {side}_set",
            f"shingles AS {side}_shingles",
        )
        pairs = skew_safe_join(pairs, side_shingles, f"{side}_row", "inner")
    return (
        with_jaccard(pairs, "left_shingles", "right_shingles")
        .filter(f"shingle_jaccard >= {threshold}D")
        .select("left_row", "right_row", "left_set", "right_set", "shingle_jaccard")
    )


def _prefilter_sketches(sketches: DataFrame, blocks: DataFrame) -> DataFrame:
    """Filter sketches to the sets in the materialized blocks, as no others can pair. May keep false positives."""
    return build_key_filter(sketches, blocks.select("row_id").distinct()).passed(
        sketches
    )


def _measure_blocks(blocks: DataFrame) -> tuple[DataFrame, float]:
    """Return the materialized blocks with their sizes, and the average number of candidate pairs per row."""
    return materialize_with_metric(
        _with_block_sizes(blocks), "blocks", "avg(if(is_right, left_rows, 0))"
    )


def find_similar_set_pairs(
    sets: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs of sets that share a scope and meet the threshold."""
    blocks = build_prefix_blocks(sets, sketches, threshold)
    return _verify_candidates(
        _generate_candidates(_with_block_sizes(blocks), threshold),
        _prefilter_sketches(sketches, blocks),
        threshold,
    )


def spanning_links(
    sets: DataFrame, sketches: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return a subset of `find_similar_set_pairs` with exactly the same connected components.

    An oversized block is usually a single group of near duplicates. Comparing its members with one
    anchor connects most of them in linear time. Sets still in different components are then compared
    exhaustively, so no connection is missed and pairs that are already connected are never scored.
    """
    threshold = settings.threshold
    blocks, pairs_per_row = _measure_blocks(
        build_prefix_blocks(sets, sketches, threshold)
    )
    sketches = _prefilter_sketches(sketches, blocks)
    if pairs_per_row <= settings.max_partners:
        return _verify_candidates(
            _generate_candidates(blocks, threshold), sketches, threshold
        )
    anchor_edges, unresolved_blocks, _ = _anchor(
        blocks.filter(f"left_rows > {settings.max_partners}"), sketches, threshold
    )
    remaining_candidates = union_by_name(
        _generate_candidates(
            blocks.filter(f"left_rows <= {settings.max_partners}"), threshold
        ),
        _generate_candidates(unresolved_blocks, threshold, _DIFFERENT_FAMILY),
    )
    return union_by_name(
        anchor_edges, _verify_candidates(remaining_candidates, sketches, threshold)
    )


def find_bucket_edges(
    collisions: DataFrame, sketches: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return enough edges to connect the similar sets within each oversized LSH bucket.

    Anchor comparisons resolve a bucket of near duplicates. If many sets remain unconnected, as with
    pages from the same template, prefix filtering prunes most pairs without comparing them.
    """
    # Constant `size` and `remaining` disable the overlap filter, since any pair in a bucket is a candidate.
    blocks = collisions.selectExpr(
        "bucket AS block",
        "row_id",
        "1 AS size",
        "1 AS remaining",
        "true AS is_left",
        "true AS is_right",
    )
    anchor_edges, unresolved_blocks, pairs_per_row = _anchor(
        _with_block_sizes(blocks), sketches, settings.threshold
    )
    if pairs_per_row <= settings.max_partners:
        remaining_edges = _verify_candidates(
            _generate_candidates(
                unresolved_blocks, settings.threshold, _DIFFERENT_FAMILY
            ),
            sketches,
            settings.threshold,
        )
    else:
        remaining_edges = spanning_links(
            unresolved_blocks.groupBy("row_id").agg(
                *exprs("collect_set(block.block) AS scopes")
            ),
            sketches,
            settings,
        )
    return union_by_name(anchor_edges, remaining_edges)


def _anchor(
    blocks: DataFrame, sketches: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame, float]:
    """Compare members with their block's anchor. Return the edges, the unresolved blocks and their pairs per row."""
    anchor_pairs = blocks.filter("row_id != anchor").selectExpr(
        "anchor AS left_row", "row_id AS right_row"
    )
    edges = materialize(_verify_candidates(anchor_pairs, sketches, threshold), "links")
    components = connected_components(edges.select("left_row", "right_row"))
    return edges, *_measure_blocks(_split_unresolved_blocks(blocks, components))


def _split_unresolved_blocks(blocks: DataFrame, components: DataFrame) -> DataFrame:
    """Split each block in two to avoid a self-join of its largest component.

    One half joins the rows outside that component to all rows; the other joins the component to the rows outside it.
    """
    members = materialize(
        blocks.join(
            components.toDF("row_id", "component"), "row_id", "left"
        ).selectExpr(
            "block",
            "row_id",
            "size",
            "remaining",
            "is_left",
            "coalesce(component, row_id) AS family",
        ),
        "families",
    )
    largest_components = (
        members.groupBy("block", "family")
        .count()
        .groupBy("block")
        .agg(
            *exprs(
                "max(struct(count, family)).family AS largest_family",
                "count(*) AS families",
            )
        )
        .filter("families > 1")
    )
    return (
        skew_safe_join(members, largest_components, "block", "inner")
        .selectExpr(
            "*",
            "family != largest_family AS outsider",
            "explode(array(true, false)) AS outsiders_lead",
        )
        .selectExpr(
            "struct(block, outsiders_lead) AS block",
            "row_id",
            "size",
            "remaining",
            "family",
            "is_left AND outsider = outsiders_lead AS is_left",
            "outsider OR outsiders_lead AS is_right",
        )
    )
