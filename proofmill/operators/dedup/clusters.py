"""Build document clusters from connected components and select a representative for each cluster."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs
from proofmill.operators.dedup.fingerprints import with_token_counts
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import union_by_name
from proofmill.operators.sieve import build_key_filter

REPRESENTATIVE_ORDER = "struct(crawled_at IS NULL, -unix_date(crawled_at), -token_count AS brevity, doc_id)"

_SINGLETON_COMPONENT = "unhex(sha2(string(doc_id), 256))"
_SINGLETON_COLUMNS = (
    "concat('cluster-', doc_id) AS cluster_id",
    "1L AS cluster_size",
    "true AS is_representative",
)


def label_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label each document with its set's `component`, falling back to `set_key` and then a hash of `doc_id`."""
    joined = skew_safe_join(members, components.toDF("set_key", "linked_to"), "set_key")
    return joined.selectExpr(
        *members.columns,
        f"coalesce(linked_to, set_key, {_SINGLETON_COMPONENT}) AS component",
    )


def summarize_clusters(labelled_members: DataFrame) -> DataFrame:
    """Return one row per component with its size, cluster ID and representative document.

    The cluster ID derives from the smallest `doc_id`, so it is stable when unrelated documents change. The
    representative is the latest document, with ties broken by highest token count and then smallest ID.
    All aggregates combine map-side, so no task collects a whole cluster.
    """
    clusters = labelled_members.groupBy("component").agg(
        *exprs(
            "min(doc_id) AS root_doc_id",
            "count(*) AS cluster_size",
            f"min({REPRESENTATIVE_ORDER}) AS best",
        )
    )
    return clusters.selectExpr(
        "component",
        "root_doc_id",
        "concat('cluster-', root_doc_id) AS cluster_id",
        "cluster_size",
        "best.doc_id AS representative_doc_id",
        "-best.brevity AS representative_tokens",
    )


def assign_clusters(labelled_members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join each document to its cluster summary and add `is_representative`."""
    assignments = skew_safe_join(labelled_members, clusters, "component", "inner")
    return assignments.selectExpr(
        "*", "doc_id = representative_doc_id AS is_representative"
    )


def assign_singleton_clusters(members: DataFrame) -> DataFrame:
    """Assign documents known to have no duplicates to singleton clusters, with the columns of `assign_clusters`."""
    return members.selectExpr(
        "*",
        f"coalesce(set_key, {_SINGLETON_COMPONENT}) AS component",
        "doc_id AS root_doc_id",
        "doc_id AS representative_doc_id",
        "token_count AS representative_tokens",
        *_SINGLETON_COLUMNS,
    )


def with_membership(
    documents: DataFrame, assignments: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Return one row per document with `cluster_id`, `cluster_size`, `is_representative` and `token_count`.

    Only members of multi-document clusters and IDs in `duplicate_ids` need joining to the stored `assignments`.
    The remaining documents are singleton clusters and bypass the shuffle.
    """
    ids_to_join = union_by_name(
        assignments.filter("cluster_size > 1").select("doc_id"),
        duplicate_ids.select("doc_id"),
    )
    key_filter = build_key_filter(documents, ids_to_join)
    membership = assignments.select(
        "doc_id", "cluster_id", "cluster_size", "is_representative", "token_count"
    )
    deduplicated = (
        key_filter.passed(documents).repartition("doc_id").dropDuplicates(["doc_id"])
    )
    joined = deduplicated.join(key_filter.passed(membership), "doc_id")
    return union_by_name(
        joined,
        with_token_counts(key_filter.refused(documents)).selectExpr(
            "*", *_SINGLETON_COLUMNS
        ),
    )


def select_representatives(clusters: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each cluster's representative document with all its columns. `documents` must be unique by `doc_id`."""
    non_key_columns = [column for column in documents.columns if column != "doc_id"]
    candidates = documents.withColumnRenamed("doc_id", "representative_doc_id")
    return clusters.join(candidates, "representative_doc_id").selectExpr(
        "representative_doc_id",
        "cluster_id",
        "cluster_size",
        *non_key_columns,
        "representative_tokens AS token_count",
    )
