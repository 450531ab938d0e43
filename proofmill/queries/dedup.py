"""Queries on near-duplicate documents."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.dedup import banding, clusters, fingerprints, pairs, reports
from proofmill.operators.dedup.corpus import Corpus
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.queries import ENTRIES_PER_PAGE
from proofmill.scratch import materialize
from proofmill.sources.tables import LONG_DOCUMENTS, WEB_DOCUMENTS


def _load_corpus(
    spark: SparkSession, folder: str, *carry: str, signatures: bool = False
) -> Corpus:
    return Corpus(WEB_DOCUMENTS.load(spark, folder), carry=carry, signatures=signatures)


def _compute_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.sketch_documents(
        WEB_DOCUMENTS.load(spark, folder), DedupSettings()
    )


def _compute_pair_budget(sketches_df: DataFrame) -> DataFrame:
    return banding.build_pair_budget_report(
        banding.bucket_sizes(banding.explode_bands(sketches_df))
    )


def _cast_pair_count_to_bigint(summary_df: DataFrame) -> DataFrame:
    """Cast `possible_pair_rows` from the decimal used in releases to bigint, enough for 2^32 documents."""
    return summary_df.withColumn(
        "possible_pair_rows", summary_df.possible_pair_rows.cast("bigint")
    )


def text_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalised text and word shingles used to measure similarity."""
    return fingerprints.shingle_documents(WEB_DOCUMENTS.load(spark, folder))


def minhash_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MinHash signatures and LSH band keys compatible with those stored by earlier runs."""
    return fingerprints.portable_fingerprints(WEB_DOCUMENTS.load(spark, folder))


def collision_buckets(
    spark: SparkSession, folder: str, page_size: int | None = None
) -> DataFrame:
    """List colliding documents per LSH band to identify buckets that make pair generation expensive."""
    sketches_df = _compute_sketches(spark, folder).select(
        "doc_id", "domain", "set_key", "bands"
    )
    band_memberships_df = banding.explode_bands(
        materialize(sketches_df, "bands"), "domain"
    )
    return banding.collision_buckets(
        band_memberships_df, banding.bucket_sizes(band_memberships_df), page_size
    )


def collision_bucket_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List colliding documents, paginated to support buckets of any size."""
    return collision_buckets(spark, folder, ENTRIES_PER_PAGE)


def pair_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether generating all candidate pairs would stay within the default budget."""
    return _compute_pair_budget(_compute_sketches(spark, folder)).drop("largest_bucket")


def scored_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every candidate pair with its exact similarity and the reason it is accepted or rejected."""
    corpus = _load_corpus(spark, folder, "domain", signatures=True)
    scored_pairs_df = pairs.document_pairs(
        corpus.candidates, corpus.members, corpus.settings
    )
    return scored_pairs_df.drop("left_domain", "right_domain")


def duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact and near-duplicate document pairs across all domains."""
    corpus = _load_corpus(spark, folder, "domain")
    duplicate_pairs_df = pairs.document_pairs(
        corpus.duplicates, corpus.members, corpus.settings
    )
    return duplicate_pairs_df.select(
        "left_doc_id", "right_doc_id", "left_domain", "right_domain", "shingle_jaccard"
    )


def duplicate_set_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate pairs between exact-duplicate groups. The pair count does not grow with group size."""
    corpus = _load_corpus(spark, folder, signatures=True)
    return pairs.label_set_pairs(corpus.candidates, corpus.members, corpus.settings)


def duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster: its connected component in the graph of duplicate pairs."""
    corpus = _load_corpus(spark, folder, "crawled_at")
    return corpus.assignments(corpus.banded_links()).select(
        "doc_id", "cluster_id", "cluster_size"
    )


def dedup_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated corpus with full provenance, without building audit tables."""
    corpus = _load_corpus(spark, folder, "crawled_at")
    cluster_summary_df = clusters.summarize_clusters(
        corpus.labelled(corpus.banded_links())
    )
    return clusters.select_representatives(
        cluster_summary_df, WEB_DOCUMENTS.load(spark, folder).dropDuplicates(["doc_id"])
    )


def exhaustive_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by the same similarity rule, using an exhaustive search that misses no pairs."""
    corpus = _load_corpus(spark, folder, "crawled_at")
    assignments_df = corpus.assignments(corpus.exhaustive_links())
    return assignments_df.select(
        "doc_id", "cluster_id", "cluster_size", "is_representative"
    )


def long_document_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster full-length, undated documents, using the longest in each cluster as its representative."""
    documents_df = LONG_DOCUMENTS.load(spark, folder).selectExpr(
        "doc_id", "text AS body", "date(NULL) AS crawled_at"
    )
    corpus = Corpus(documents_df)
    return corpus.assignments(corpus.banded_links()).selectExpr(
        "doc_id",
        "root_doc_id",
        "cluster_size",
        "token_count",
        "is_representative AS kept",
    )


def cluster_inspection(
    spark: SparkSession, folder: str, page_size: int | None = None
) -> DataFrame:
    """Return one row per duplicate cluster with its members, source diversity and minimum edge similarity."""
    corpus = _load_corpus(spark, folder, *reports.INSPECTED_COLUMNS, signatures=True)
    members_df = materialize(
        corpus.assignments(corpus.banded_links()).filter("cluster_size > 1"),
        "clustered",
    )
    return reports.cluster_inspection(members_df, corpus.link_totals(), page_size)


def cluster_inspection_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate clusters, with members paginated to support clusters of any size."""
    return cluster_inspection(spark, folder, ENTRIES_PER_PAGE)


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize exact and near duplicates within and across web pages."""
    corpus = _load_corpus(spark, folder, "warc_record_id", "capture_url")
    return reports.duplicate_summary(
        corpus.candidate_census().at_least(corpus.settings.threshold)
    )


def domain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count possible, candidate and accepted pairs per domain."""
    corpus = _load_corpus(spark, folder, "domain")
    return _cast_pair_count_to_bigint(
        reports.domain_summary(corpus.candidate_census(), corpus.settings)
    )


def candidate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much LSH banding reduces the pair search space, and the cross-domain pair count."""
    corpus = _load_corpus(spark, folder, "domain")
    return _cast_pair_count_to_bigint(
        reports.candidate_summary(
            corpus.candidate_census(),
            _compute_pair_budget(corpus.sketches),
            corpus.settings,
        )
    )


def dedup_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of the corpus deduplication removes and retains."""
    corpus = _load_corpus(spark, folder, "crawled_at")
    return reports.dedup_metrics(
        clusters.summarize_clusters(corpus.labelled(corpus.banded_links())),
        corpus.settings,
    )


def banding_recall_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure LSH banding recall against the true duplicate pairs at each similarity level."""
    corpus = _load_corpus(spark, folder)
    detected_pair_counts = corpus.candidate_census().at_least(corpus.settings.threshold)
    return reports.audit_recall(
        corpus.exhaustive_census(), detected_pair_counts, corpus.settings
    )
