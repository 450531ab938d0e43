"""Remove near-duplicate text blocks from a document snapshot, and publish the result with its audit tables."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from proofmill.functions.sql import MAX_BIGINT, exprs
from proofmill.operators.crawl.blocks import source_records, source_summary
from proofmill.operators.dedup import banding, clusters, reports
from proofmill.operators.dedup.corpus import Corpus
from proofmill.operators.dedup.fingerprints import with_signatures
from proofmill.operators.dedup.index import FINGERPRINT_COLUMNS, SimilarityIndex
from proofmill.operators.dedup.pairs import document_pairs, label_set_pairs
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.distribution import get_shuffle_partitions
from proofmill.operators.quality import require_consistent_keys
from proofmill.plans import PAGE_SIZE
from proofmill.scratch import materialize, materialize_with_metric, scratch_scope
from proofmill.session import run_concurrently
from proofmill.sources.files import Source, read_documents
from proofmill.sources.pins import Pin, digest_inputs, require_expected, verify_pin
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import WEB_DOCUMENTS

# Redistribution policy for third-party crawled content. Other inputs are fixtures or user-managed.
THIRD_PARTY_POLICY = "local_only_rights_review_required"

MEMBERSHIP_COLUMNS = ("cluster_id", "doc_id", "cluster_size", "is_representative")


@dataclass(frozen=True)
class DedupOptions:
    """Similarity settings and limits that bound the cost of the audit tables.

    The job fails before pair generation if the LSH buckets contain more than `max_pair_slots` document
    pairs; otherwise, the pair tables list every pair. `clusters_only` skips the pair tables and the
    budget check: it finds the same clusters without a cost quadratic in the size of duplicate groups,
    and writes the fingerprints as a similarity index.
    """

    settings: DedupSettings = DedupSettings()
    max_pair_slots: int = banding.DEFAULT_PAIR_BUDGET
    page_size: int = PAGE_SIZE
    clusters_only: bool = False

    def with_budget_for(self, documents: int) -> "DedupOptions":
        """Return a copy whose pair budget covers the given document count, even if all are duplicates."""
        return replace(
            self,
            max_pair_slots=min(
                self.settings.bands * math.comb(documents, 2), MAX_BIGINT
            ),
        )


def run(
    spark: SparkSession,
    source: Source,
    output: str,
    options: DedupOptions = DedupOptions(),
    snapshot: Mapping[str, Any] | None = None,
) -> Release:
    """Deduplicate a CSV or Parquet snapshot and publish the result as the `deduped_documents` table.

    `snapshot` is the input's metadata, such as the manifest of a block snapshot. Its
    `snapshot_sha256`, `snapshot_bytes`, `block_rows` and optional `record_manifest` are verified first.
    Any `expected_results` are checked before writing.
    """
    input_digests = (
        {} if snapshot is None else _verify_snapshot(spark, source, snapshot)
    )
    documents = read_documents(spark, source)
    metadata = snapshot or {}
    with scratch_scope(spark):
        release = write_deduplicated(
            documents,
            output,
            options,
            metadata.get("expected_results", {}),
            check_ids=True,
        )
        return release.publish(
            "web_dedup",
            inputs=input_digests,
            snapshot_verified=snapshot is not None,
            redistribution=_get_redistribution_policy(metadata),
        )


def read_validated_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Read a document snapshot, failing if any `doc_id` is missing or maps to conflicting rows."""
    documents = read_documents(spark, source)
    require_consistent_keys(documents, "doc_id")
    return documents


def _verify_snapshot(
    spark: SparkSession, source: Source, snapshot: Mapping[str, Any]
) -> dict:
    record_manifest = snapshot.get("record_manifest", {})
    input_digests = digest_inputs(
        spark, {"documents": source, "record_manifest": record_manifest.get("path")}
    )
    pin = Pin(
        snapshot["snapshot_sha256"], snapshot["snapshot_bytes"], snapshot["block_rows"]
    )
    verify_pin(spark, source, WEB_DOCUMENTS, pin, input_digests.get("documents", {}))
    require_expected(
        input_digests.get("record_manifest", {}), record_manifest, "the record manifest"
    )
    return input_digests


def _get_redistribution_policy(metadata: Mapping[str, Any]) -> str:
    if metadata.get("third_party_crawled_content"):
        return THIRD_PARTY_POLICY
    return (
        "repository_fixture"
        if metadata.get("data_classification") == "synthetic_fixture"
        else "user_managed"
    )


def _enforce_pair_budget(
    sketches_df: DataFrame, options: DedupOptions
) -> tuple[DataFrame, DataFrame, dict]:
    """Return LSH bucket sizes, the budget report and counts. Fails if the pair budget is exceeded."""
    band_observation = Observation()
    all_buckets_df = banding.bucket_sizes(
        banding.explode_bands(sketches_df, unique=True), at_least=1
    )
    observed_df = all_buckets_df.observe(
        band_observation,
        *exprs("coalesce(sum(member_count), 0) AS band_membership_rows")
    )
    bucket_sizes_df, bucket_count = materialize_with_metric(
        observed_df.filter("member_count > 1"), "bucket-sizes", "count(*)"
    )
    budget_df = banding.build_pair_budget_report(
        bucket_sizes_df, options.max_pair_slots
    )
    return (
        bucket_sizes_df,
        budget_df,
        banding.require_within_budget(budget_df)
        | band_observation.get
        | {"collision_bucket_rows": bucket_count},
    )


def write_deduplicated(
    documents: DataFrame,
    output: str,
    options: DedupOptions,
    expected: Mapping[str, Any],
    check_ids: bool = False,
) -> Release:
    """Cluster the documents, validate the counts, and write the tables to an unpublished release."""
    release = new_release(documents.sparkSession, output)
    if options.clusters_only:
        corpus = Corpus(documents, options.settings, check_ids=check_ids)
        counts = _write_clusters(release, documents, corpus, options, expected)
    else:
        corpus = Corpus(
            documents,
            options.settings,
            reports.INSPECTED_COLUMNS,
            signatures=True,
            check_ids=check_ids,
        )
        counts = _write_with_audit(release, documents, corpus, options, expected)
    release.manifest.update(counts=counts, parameters=asdict(options))
    return release


def _filter_representatives(members_df: DataFrame) -> DataFrame:
    return members_df.filter("is_representative")


def _materialize_members(assignments_df: DataFrame) -> DataFrame:
    unused_columns = ("component", "root_doc_id", "representative_tokens", "crawled_at")
    return materialize(
        assignments_df.drop(*unused_columns), "members", compression="zstd"
    )


def _write_clusters(
    release: Release,
    documents: DataFrame,
    corpus: Corpus,
    options: DedupOptions,
    expected: Mapping[str, Any],
) -> dict:
    members_df = _materialize_members(
        corpus.assignments(corpus.banded_links()).select(
            *MEMBERSHIP_COLUMNS, "token_count"
        )
    )
    counts = (
        reports.dedup_metrics(_filter_representatives(members_df), options.settings)
        .first()
        .asDict()
    )
    require_expected(counts, expected, "the result")
    non_key_columns = documents.drop("doc_id").columns
    deduped_df = _filter_representatives(
        clusters.with_membership(documents, members_df, corpus.repeats)
    ).selectExpr(
        "doc_id AS representative_doc_id",
        "cluster_id",
        "cluster_size",
        *non_key_columns,
        "token_count"
    )
    membership_tables = {"clusters": members_df.select(*MEMBERSHIP_COLUMNS)}
    empty_index = SimilarityIndex(options.settings, get_shuffle_partitions(documents))
    index, _ = run_concurrently(
        documents.sparkSession,
        lambda: empty_index.founded(corpus.sketches, release.folder / "fingerprints"),
        lambda: release.write(
            parquet={"deduped_documents": deduped_df, **membership_tables},
            csv=membership_tables,
        ),
    )
    release.manifest["index"] = asdict(index)
    return counts


def _write_with_audit(
    release: Release,
    documents: DataFrame,
    corpus: Corpus,
    options: DedupOptions,
    expected: Mapping[str, Any],
) -> dict:
    spark = documents.sparkSession
    settings = options.settings
    bucket_sizes_df, budget_df, counts = _enforce_pair_budget(corpus.sketches, options)

    pair_counts = corpus.candidate_census()
    assignments_df = corpus.assignments(corpus.banded_links(candidates_needed=True))
    members_df = _materialize_members(assignments_df)
    nonempty_count = members_df.filter("token_count > 0").count()
    summaries = {
        "duplicate_summary": reports.duplicate_summary(
            pair_counts.at_least(settings.threshold)
        ),
        "candidate_summary": reports.candidate_summary(
            pair_counts, budget_df, settings
        ),
        "source_summary": source_summary(documents),
        "dedup_metrics": reports.dedup_metrics(
            _filter_representatives(members_df), settings
        ),
    }
    summary_tables = run_concurrently(
        spark, *(summary_df.toArrow for summary_df in summaries.values())
    )
    for arrow_table in summary_tables:
        counts |= arrow_table.to_pylist()[0]
    counts["possible_pair_rows"] = int(counts["possible_pair_rows"])
    counts["representative_rows"] = counts["cluster_count"]
    require_expected(
        counts, {"band_membership_rows": nonempty_count * settings.bands}, "the banding"
    )
    require_expected(counts, expected, "the result")

    band_memberships_df = banding.explode_bands(corpus.sketches, "domain", unique=True)
    inspection_df, buckets_df, blocks_df = run_concurrently(
        spark,
        lambda: reports.cluster_inspection(
            members_df, corpus.link_totals(candidates_needed=True), options.page_size
        ),
        lambda: banding.collision_buckets(
            band_memberships_df, bucket_sizes_df, options.page_size
        ),
        lambda: clusters.with_membership(documents, members_df, corpus.repeats),
    )
    release.write(
        parquet={
            "scored_pairs": document_pairs(
                corpus.candidates, corpus.paired_members, settings
            ),
            "set_pairs": label_set_pairs(
                corpus.candidates, corpus.paired_members, settings
            ),
            "clusters": members_df.select(*MEMBERSHIP_COLUMNS),
            "source_blocks": blocks_df,
            "fingerprints": with_signatures(corpus.sketches, settings).select(
                *FINGERPRINT_COLUMNS, "signature"
            ),
        },
        csv={
            "cluster_inspection": inspection_df,
            "collision_buckets": buckets_df,
            "domain_summary": reports.domain_summary(pair_counts, settings),
            "clusters": members_df.select(*MEMBERSHIP_COLUMNS),
            **{
                name: spark.createDataFrame(arrow_table)
                for name, arrow_table in zip(summaries, summary_tables)
            },
        },
    )
    _write_derived_tables(release)
    release.declare_keys(
        cluster_inspection=["cluster_id", "page"],
        collision_buckets=["lsh_band", "page"],
    )
    pair_tables = {
        "candidate_pair_rows": "scored_pairs",
        "duplicate_pair_rows": "duplicate_pairs",
    }
    written_counts = {
        metric: release.rows(table) for metric, table in pair_tables.items()
    }
    require_expected(counts, written_counts, "the summary of the pair tables")
    return counts


def _write_derived_tables(release: Release) -> None:
    """Derive the remaining tables from those already written, to avoid shuffling the text again."""
    blocks_df = release.table("source_blocks")
    deduped_df = blocks_df.filter("is_representative").drop("is_representative")
    release.write(
        parquet={
            "deduped_documents": deduped_df.withColumnRenamed(
                "doc_id", "representative_doc_id"
            )
        },
        csv={
            "duplicate_pairs": release.table("scored_pairs").filter("is_duplicate"),
            "source_records": source_records(blocks_df, unique=True),
        },
    )
