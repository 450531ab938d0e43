"""Exact similarity scoring for the candidate pairs generated by LSH banding."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import evaluate_once, exprs, first_match, struct_of
from proofmill.operators.dedup.banding import drop_duplicate_buckets
from proofmill.operators.dedup.fingerprints import with_signatures
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.distribution import (
    explode_tiles,
    skew_safe_join,
    get_shuffle_partitions,
    tile_index,
    tiled_self_join,
)
from proofmill.operators.quality import union_by_name


def with_jaccard(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add `shingle_jaccard`, the Jaccard similarity of two set-valued columns."""
    counted = evaluate_once(pairs, common=f"size(array_intersect({left}, {right}))")
    return counted.selectExpr(
        "*", f"common / (size({left}) + size({right}) - common) AS shingle_jaccard"
    )


def first_shared_band(settings: DedupSettings) -> str:
    """Return a SQL expression for the first index at which `l.bands` and `r.bands` match."""
    # This runs for every pair in a bucket, so unroll it into a CASE that supports codegen; lambdas are interpreted.
    when_clauses = (
        f"WHEN l.bands[{band}] = r.bands[{band}] THEN {band}"
        for band in range(settings.bands)
    )
    return f"CASE {' '.join(when_clauses)} END"


def _count_equal_positions(column: str) -> str:
    return f"size(array_remove(zip_with(l.{column}, r.{column}, (one, other) -> one = other), false))"


def score_set_pairs(
    collisions: DataFrame,
    sketches: DataFrame,
    settings: DedupSettings,
    weighed: bool = False,
    signed: bool = False,
) -> DataFrame:
    """Score each pair of distinct sets that share a bucket, putting the set with fewer copies on the left.

    Sets are shuffled by bucket and scored there, so pairs are never shuffled. A pair that shares
    several bands is kept only for the first. If `weighed` is true, add `pairs`, the product of both `set_rows`.
    `signature_overlap` is null unless `signed` is true.
    """
    stored_signature = (
        ["signature"] if signed and "signature" in sketches.columns else []
    )
    features = sketches.filter("set_key IS NOT NULL").select(
        "row_id", "set_key", "shingles", "bands", *stored_signature
    )
    members = drop_duplicate_buckets(collisions, "bucket_sets").join(features, "row_id")
    members = with_signatures(members, settings) if signed else members
    matching_slots = _count_equal_positions("signature") if signed else "NULL"
    # Both sides must read the same rows and columns, whatever the caller selects, or Spark cannot reuse the exchange.
    candidates = tiled_self_join(
        members, ["band_index", "bucket"], "row_id", "bucket_sets"
    ).filter(
        f"{first_shared_band(settings)} = band_index AND (l.set_rows, l.set_key) < (r.set_rows, r.set_key)"
    )
    return (
        with_jaccard(candidates, "l.shingles", "r.shingles")
        .filter("shingle_jaccard > 0")
        .selectExpr(
            "l.set_key AS left_set",
            "r.set_key AS right_set",
            f"bigint({_count_equal_positions('bands')}) AS shared_bands",
            "shingle_jaccard",
            f"{matching_slots} / {settings.slots} AS signature_overlap",
            *(["l.set_rows * r.set_rows AS pairs"] if weighed else []),
        )
    )


def _expand_set_pairs(
    set_pairs: DataFrame, sets: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Join the columns of `sets` to both sides of each pair, and add a self-pair for each set with multiple copies."""
    cross_pairs, pair_columns = set_pairs, []
    for side in ("left", "right"):
        side_columns = [
            f"set_key AS {side}_set",
            *(f"{name} AS {side}_{name}" for name in sets.drop("set_key").columns),
        ]
        cross_pairs = skew_safe_join(
            cross_pairs, sets.selectExpr(*side_columns), f"{side}_set", "inner"
        )
        pair_columns = pair_columns + side_columns
    self_pairs = sets.filter("copies > 1").selectExpr(
        *pair_columns,
        f"{settings.bands}L AS shared_bands",
        "1D AS shingle_jaccard",
        "1D AS signature_overlap",
    )
    return union_by_name(cross_pairs, self_pairs)


def _with_verdict(pairs: DataFrame, settings: DedupSettings) -> DataFrame:
    """Add `is_duplicate`, based only on exact Jaccard similarity, and a `reason` that also reflects MinHash overlap."""
    jaccard_match = f"shingle_jaccard >= {settings.threshold}D"
    minhash_match = f"signature_overlap >= {settings.overlap_threshold}D"
    reasons = {
        "jaccard_and_minhash": f"{jaccard_match} AND {minhash_match}",
        "jaccard_match": jaccard_match,
        "minhash_only_rejected": minhash_match,
    }
    reason = first_match(reasons, "below_jaccard_threshold")
    return pairs.selectExpr(
        "*", f"{jaccard_match} AS is_duplicate", f"{reason} AS reason"
    )


def _canonicalize_pairs(
    pairs: DataFrame, left: str, right: str, detail_field: str, settings: DedupSettings
) -> DataFrame:
    """Flatten scored pairs of (doc_id, `detail_field`) structs with the smaller id on the left, and add the verdict."""
    ordered = pairs.selectExpr(
        "*", f"least({left}, {right}) AS low", f"greatest({left}, {right}) AS high"
    )
    scored = ordered.selectExpr(
        "low.doc_id AS left_doc_id",
        "high.doc_id AS right_doc_id",
        f"low.{detail_field} AS left_{detail_field}",
        f"high.{detail_field} AS right_{detail_field}",
        "shared_bands",
        "shingle_jaccard",
        "signature_overlap",
    )
    return _with_verdict(scored, settings)


def label_set_pairs(
    set_pairs: DataFrame, members: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return a compact form of `document_pairs` that represents each set by its smallest doc_id and its copy count."""
    sets = members.filter("set_key IS NOT NULL").groupBy("set_key")
    pairs = _expand_set_pairs(
        set_pairs,
        sets.agg(*exprs("min(doc_id) AS name", "count(*) AS copies")),
        settings,
    )
    left, right = (
        struct_of(doc_id=f"{side}_name", copies=f"{side}_copies")
        for side in ("left", "right")
    )
    return _canonicalize_pairs(pairs, left, right, "copies", settings)


def document_pairs(
    set_pairs: DataFrame, members: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Expand set pairs into document pairs, including the pairs of copies within each set.

    This is the only step whose output is quadratic in a set's copy count. The work is split into
    cells, one per combination of left and right tile, which are distributed across all tasks.
    """
    members = members.filter("set_key IS NOT NULL").select(
        "set_key", "doc_id", "domain"
    )
    sets = members.groupBy("set_key").agg(*exprs("count(*) AS copies"))
    tiled_members = skew_safe_join(members, sets, "set_key", "inner").selectExpr(
        "set_key",
        f"{tile_index('doc_id', 'copies')} AS tile",
        "struct(doc_id, domain) AS document",
    )
    pairs = (
        _expand_set_pairs(set_pairs, sets, settings)
        .selectExpr("*", f"{explode_tiles('left_copies')} AS left_tile")
        .selectExpr("*", f"{explode_tiles('right_copies')} AS right_tile")
        .repartition(
            get_shuffle_partitions(sets),
            "left_set",
            "left_tile",
            "right_set",
            "right_tile",
        )
    )
    for side in ("left", "right"):
        join_keys = [f"{side}_set", f"{side}_tile"]
        pairs = pairs.join(
            tiled_members.toDF(*join_keys, f"{side}_document"), join_keys
        )
    pairs = pairs.filter("left_set != right_set OR left_document < right_document")
    return _canonicalize_pairs(
        pairs, "left_document", "right_document", "domain", settings
    )
