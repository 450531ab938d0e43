"""Incrementally add documents to a clustered corpus, at a cost that scales with the affected clusters."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs, first_match
from proofmill.operators.dedup.banding import find_colliding_sets, prefilter_by_buckets
from proofmill.operators.dedup.clusters import REPRESENTATIVE_ORDER, label_members
from proofmill.operators.dedup.corpus import Corpus
from proofmill.operators.dedup.index import IngestBatch
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.graph import connected_components
from proofmill.operators.quality import union_by_name
from proofmill.operators.sieve import (
    join_with_minimal_shuffle,
    build_duplicate_key_filter,
)
from proofmill.scratch import materialize

_CHANGE_TYPE = first_match(
    {
        "added": "is_new AND is_representative",
        "duplicate": "is_new",
        "retained": "is_representative",
        "superseded": "was_kept",
    },
    "already_removed",
)


class _Frontier(Corpus):
    """A batch's unindexed sets and matching stored sets. Only buckets with an unindexed set can produce new edges."""

    def __init__(self, delivery: IngestBatch):
        buckets = union_by_name(delivery.stored_sets, delivery.sets).selectExpr(
            "explode(bands) AS bucket"
        )
        colliding_sets = prefilter_by_buckets(
            delivery.sets, build_duplicate_key_filter(buckets, "bucket")
        )
        unseen_sets = colliding_sets.join(delivery.holdings, "set_key", "left_anti")
        sets = union_by_name(
            delivery.stored_sets, unseen_sets.selectExpr("*", "true AS unseen")
        )
        self.settings = delivery.index.settings
        self.sketches = materialize(
            sets.selectExpr("*", "monotonically_increasing_id() AS row_id"), "sketches"
        )

    def _colliding_sets(self) -> DataFrame:
        affected_buckets = (
            self.sketches.filter("unseen")
            .selectExpr("explode(bands) AS bucket")
            .distinct()
        )
        return skew_safe_join(
            find_colliding_sets(self.sketches.selectExpr("*", "1L AS set_rows")),
            affected_buckets,
            "bucket",
            "left_semi",
        )


def bucket_sizes(delivery: IngestBatch) -> DataFrame:
    """Return the `member_count`, including existing documents, of each bucket in which a new document collides."""
    new_members = delivery.members.filter("is_new").selectExpr(
        "set_key", "1L AS copies", "is_new"
    )
    aggregations = exprs("sum(copies) AS copies", "bool_or(is_new) AS is_new")
    return (
        union_by_name(new_members, delivery.holdings.select("set_key", "copies"))
        .groupBy("set_key")
        .agg(*aggregations)
        .join(union_by_name(delivery.stored_sets, delivery.unseen_sets), "set_key")
        .selectExpr("copies", "is_new", "posexplode(bands) AS (band_index, bucket)")
        .groupBy("band_index", "bucket")
        .agg(*aggregations)
        .filter("is_new AND copies > 1")
        .withColumnRenamed("copies", "member_count")
    )


def compute_cluster_merges(
    delivery: IngestBatch, clusters: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Map each new document and each affected existing cluster to its merged cluster.

    `clusters` and `representatives` are the existing members and representative documents. Clusters can only merge,
    so an existing cluster is reduced to its representative and size, and a new document is a singleton cluster.
    Returns their `cluster_id`, `doc_id` and `is_new`, with the `merged_id`, `merged_size` and `keeper`
    (representative) of the resulting cluster.
    """
    first_doc_ids = delivery.holdings.groupBy("set_key").agg(
        *exprs("min(first_doc_id) AS doc_id")
    )
    set_clusters = materialize(
        join_with_minimal_shuffle(
            clusters.select("doc_id", "cluster_id"), first_doc_ids, "doc_id"
        ),
        "homes",
    )
    root_sets = set_clusters.groupBy("cluster_id").agg(
        *exprs("min(set_key) AS set_key")
    )
    edges = union_by_name(
        skew_safe_join(
            set_clusters.withColumnRenamed("set_key", "left_set"),
            root_sets.toDF("cluster_id", "right_set"),
            "cluster_id",
        ),
        _Frontier(delivery).banded_links(),
    )
    existing_clusters = representatives.selectExpr(
        "cluster_id",
        "cluster_size",
        "representative_doc_id AS doc_id",
        "crawled_at",
        "token_count",
    )
    input_clusters = union_by_name(
        join_with_minimal_shuffle(
            existing_clusters, root_sets, "cluster_id"
        ).selectExpr("*", "false AS is_new"),
        delivery.members.filter("is_new").selectExpr(
            "*", "'cluster-' || doc_id AS cluster_id", "1L AS cluster_size"
        ),
    )
    labelled = materialize(
        label_members(
            input_clusters, connected_components(edges.select("left_set", "right_set"))
        ),
        "parts",
    )
    aggregations = ("min(cluster_id) AS merged_id", "sum(cluster_size) AS merged_size")
    merged_clusters = labelled.groupBy("component").agg(
        *exprs(*aggregations, f"min({REPRESENTATIVE_ORDER}).doc_id AS keeper")
    )
    merges = skew_safe_join(
        labelled.select("component", "cluster_id", "doc_id", "is_new"),
        merged_clusters,
        "component",
        "inner",
    )
    return materialize(merges.drop("component"), "merges")


def update_members(clusters: DataFrame, merges: DataFrame) -> DataFrame:
    """Return each document's cluster, `previous_cluster_id` and `change`. Only the ids of duplicates are shuffled."""
    existing_members = clusters.selectExpr(
        "* EXCEPT (is_representative)", "is_representative AS was_kept"
    )
    affected_clusters = merges.filter("NOT is_new").drop("doc_id", "is_new")
    members = union_by_name(
        join_with_minimal_shuffle(
            existing_members, affected_clusters, "cluster_id", "left"
        ),
        merges.filter("is_new"),
    )
    is_unaffected_duplicate = "keeper IS NULL AND NOT was_kept"
    representatives = clusters.filter(
        "is_representative AND cluster_size > 1"
    ).selectExpr("cluster_id", "doc_id AS keeper")
    members = union_by_name(
        members.filter(f"NOT ({is_unaffected_duplicate})"),
        skew_safe_join(
            members.filter(is_unaffected_duplicate).drop("keeper"),
            representatives,
            "cluster_id",
        ),
    )
    return members.selectExpr(
        "doc_id",
        "is_new IS TRUE AS is_new",
        "was_kept",
        "if(is_new, NULL, cluster_id) AS previous_cluster_id",
        "coalesce(merged_id, cluster_id) AS cluster_id",
        "coalesce(merged_size, cluster_size) AS cluster_size",
        "coalesce(keeper, doc_id) AS representative_doc_id",
        "representative_doc_id = doc_id AS is_representative",
    ).selectExpr("*", f"{_CHANGE_TYPE} AS change")


def update_representatives(
    representatives: DataFrame, incoming_documents: DataFrame, merges: DataFrame
) -> DataFrame:
    """Select the post-merge representatives from the existing `representatives` and `incoming_documents`.

    `incoming_documents` must have one row per id. Existing text outside the affected clusters is not shuffled.
    """
    updates = merges.drop("cluster_id").withColumnRenamed(
        "doc_id", "representative_doc_id"
    )
    candidates = union_by_name(
        join_with_minimal_shuffle(
            representatives,
            updates.filter("NOT is_new"),
            "representative_doc_id",
            "left",
        ),
        incoming_documents.withColumnRenamed("doc_id", "representative_doc_id").join(
            updates.filter("is_new"), "representative_doc_id"
        ),
    )
    merged_columns = {"cluster_id": "merged_id", "cluster_size": "merged_size"}
    return candidates.filter(
        "(keeper = representative_doc_id) IS NOT FALSE"
    ).selectExpr(
        *(
            (
                f"coalesce({merged_columns[name]}, {name}) AS {name}"
                if name in merged_columns
                else name
            )
            for name in representatives.columns
        )
    )
