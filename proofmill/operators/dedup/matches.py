"""Match each document in a delivery against earlier documents to get its duplicate count and best match."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import evaluate_once, exprs, first_match
from proofmill.operators.dedup.banding import (
    prefilter_by_buckets,
    drop_duplicate_buckets,
)
from proofmill.operators.dedup.index import IndexLookup
from proofmill.operators.dedup.pairs import first_shared_band
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.distribution import skew_safe_join, tiled_join
from proofmill.operators.quality import union_by_name
from proofmill.operators.sieve import build_key_filter
from proofmill.scratch import materialize, materialize_with_metric

_VERDICT = first_match(
    {
        "empty": "set_key IS NULL",
        "novel": "match_count IS NULL",
        "exact_copy": "best.jaccard = 1",
    },
    "near_copy",
)


def _measure_shared_buckets(shapes: DataFrame) -> tuple[DataFrame, float]:
    """Return the sizes of the buckets present on both sides, and the average number of candidate pairs per member."""
    members = shapes.selectExpr("is_stored", "explode(array_compact(bands)) AS bucket")
    counts = exprs(
        "count_if(NOT is_stored) AS left_rows", "count_if(is_stored) AS right_rows"
    )
    sizes = (
        members.groupBy("bucket")
        .agg(*counts)
        .filter("left_rows > 0 AND right_rows > 0")
    )
    return materialize_with_metric(
        sizes,
        "bucket-sizes",
        "sum(1D * left_rows * right_rows) / sum(left_rows + right_rows)",
    )


def _project_to_shared_features(sets: DataFrame) -> DataFrame:
    """Reduce each set to the shingles and bands present on both sides, and hash the result into a `shape` key.

    Sets with the same original size and shared features score identically against every candidate. Templated pages
    therefore collapse into a few shapes, and their pairs are counted instead of compared individually.
    """
    key_columns = ["is_stored", "set_key"]
    items = sets.selectExpr(*key_columns, "explode(concat(shingles, bands)) AS item")
    shared_items = (
        items.groupBy("item")
        .agg(*exprs("min(is_stored) != max(is_stored) AS shared"))
        .filter("shared")
    )
    shared_by_set = (
        skew_safe_join(items, shared_items, "item", "left_semi")
        .groupBy(*key_columns)
        .agg(*exprs("collect_list(item) AS shared"))
    )
    projected = sets.join(shared_by_set, key_columns).selectExpr(
        *key_columns,
        "size",
        "array_intersect(shingles, shared) AS shingles",
        "transform(bands, band -> if(array_contains(shared, band), band, NULL)) AS bands",
    )
    return projected.selectExpr(
        "*", "unhex(sha2(to_json(struct(size, shingles, bands)), 256)) AS shape"
    )


def _assign_buckets(shapes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the buckets each shape must be shuffled to, along with their sizes."""
    memberships = shapes.selectExpr(
        "is_stored", "shape", "posexplode(bands) AS (band_index, bucket)"
    )
    return drop_duplicate_buckets(
        skew_safe_join(memberships, sizes, "bucket", "inner"), "left_rows + right_rows"
    )


def _similar(
    arriving: DataFrame,
    stored: DataFrame,
    memberships: DataFrame,
    settings: DedupSettings,
) -> DataFrame:
    """Return incoming (`l`) and stored (`r`) shape pairs that share a bucket and meet the `jaccard` threshold."""
    left_members, right_members = (
        memberships.filter(condition).drop("is_stored")
        for condition in ("NOT is_stored", "is_stored")
    )
    candidates = tiled_join(
        left_members.join(arriving, "shape"),
        right_members.join(stored, "shape"),
        ["band_index", "bucket"],
        "shape",
    )
    return (
        evaluate_once(
            candidates.filter(f"{first_shared_band(settings)} = band_index"),
            common="size(array_intersect(l.shingles, r.shingles))",
        )
        .selectExpr(
            "l.shape",
            "r.holdings",
            "l.deliveries",
            "common / (l.size + r.size - common) AS jaccard",
        )
        .filter(f"jaccard >= {settings.threshold}D")
    )


def verdicts(delivery: IndexLookup) -> DataFrame:
    """Return each document's `delivery`, `verdict`, `match_count`, `best_match_doc_id` and `shingle_jaccard`.

    Documents only match those from earlier deliveries, so a redelivered document keeps its original verdict. The best
    match has the highest similarity, with ties broken by smallest id. Pairs are aggregated in the scoring tasks.
    """
    settings, members, stored_counts = (
        delivery.index.settings,
        delivery.members,
        delivery.holdings,
    )
    stored_buckets = build_key_filter(
        delivery.sets, delivery.stored_sets.selectExpr("explode(bands) AS bucket")
    )
    candidate_sets = prefilter_by_buckets(delivery.sets, stored_buckets)
    shapes = union_by_name(
        candidate_sets.selectExpr("*", "false AS is_stored"),
        delivery.stored_sets.selectExpr("*", "true AS is_stored"),
    ).selectExpr("*", "size(shingles) AS size", "set_key AS shape")
    sizes, pairs_per_member = _measure_shared_buckets(shapes)
    if pairs_per_member > settings.max_partners:
        sets = materialize(_project_to_shared_features(shapes), "folded-sets")
        shapes = materialize(sets.dropDuplicates(["is_stored", "shape"]), "shapes")
        sizes, _ = _measure_shared_buckets(shapes)
        members = skew_safe_join(
            members, sets.filter("NOT is_stored").select("set_key", "shape"), "set_key"
        )
        stored_counts = stored_counts.join(
            sets.filter("is_stored").select("set_key", "shape"), "set_key"
        )
    else:
        members, stored_counts = (
            df.selectExpr("*", "set_key AS shape") for df in (members, stored_counts)
        )

    deliveries_by_shape = members.groupBy("shape").agg(
        *exprs("collect_set(delivery) AS deliveries")
    )
    counts_by_shape = (
        stored_counts.groupBy("shape", "delivery")
        .agg(*exprs("sum(copies) AS copies", "min(first_doc_id) AS doc_id"))
        .groupBy("shape")
        .agg(
            *exprs(
                "collect_list(struct(delivery AS held_since, copies, doc_id)) AS holdings"
            )
        )
    )
    incoming = shapes.filter("NOT is_stored").join(deliveries_by_shape, "shape")
    stored = shapes.filter("is_stored").join(counts_by_shape, "shape")
    matches = (
        _similar(incoming, stored, _assign_buckets(shapes, sizes), settings)
        .selectExpr("*", "explode(deliveries) AS delivery")
        .selectExpr("*", "inline(holdings)")
        .filter("held_since < delivery")
        .groupBy("shape", "delivery")
        .agg(
            *exprs(
                "sum(copies) AS match_count",
                "min(struct(-jaccard, doc_id, jaccard)) AS best",
            )
        )
    )
    return skew_safe_join(members, matches, ["shape", "delivery"]).selectExpr(
        "doc_id",
        "delivery",
        f"{_VERDICT} AS verdict",
        "coalesce(match_count, 0) AS match_count",
        "best.doc_id AS best_match_doc_id",
        "best.jaccard AS shingle_jaccard",
    )
