"""Incrementally update a deduplicated release, and report which documents are added, retained or removed."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from proofmill.errors import DataQualityError
from proofmill.operators.dedup import banding, growth
from proofmill.operators.dedup.index import (
    FINGERPRINT_COLUMNS,
    IngestBatch,
    SimilarityIndex,
)
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.distribution import get_shuffle_partitions
from proofmill.plans.web_dedup import (
    MEMBERSHIP_COLUMNS,
    DedupOptions,
    read_validated_documents,
)
from proofmill.scratch import scratch_scope
from proofmill.session import run_concurrently
from proofmill.sources.files import Source
from proofmill.sources.releases import Release, new_release

_CHANGE_COLUMNS = (
    "doc_id",
    "is_new",
    "previous_cluster_id",
    "cluster_id",
    "representative_doc_id",
    "change",
)


def run(
    spark: SparkSession,
    earlier: Release,
    source: Source,
    output: str,
    options: DedupOptions = DedupOptions(),
) -> Release:
    """Publish a release equivalent to a full deduplication of all documents, plus a per-document `changes` table.

    `earlier` is a release of the deduplication job or of this job, and is not modified. An existing document may be
    resubmitted only with the same text and date. Stored fingerprints are read only as needed to match new documents,
    and only new fingerprints are written, so the new release still depends on previous runs' `fingerprints` folders.
    """
    release = new_release(spark, output)
    documents = read_validated_documents(spark, source)
    with scratch_scope(spark):
        batch = IngestBatch(
            _load_or_build_index(earlier, release, options.settings), documents
        )
        budget = banding.build_pair_budget_report(
            growth.bucket_sizes(batch), options.max_pair_slots
        )
        counts = banding.require_within_budget(budget)

        clusters = earlier.table("clusters")
        representatives = earlier.table("deduped_documents")
        merges = growth.compute_cluster_merges(batch, clusters, representatives)
        members = growth.update_members(clusters, merges)
        batch_docs = documents.dropDuplicates(["doc_id"]).join(
            batch.members.select("doc_id", "token_count"), "doc_id"
        )
        tables = {
            "changes": members.select(*_CHANGE_COLUMNS),
            "clusters": members.select(*MEMBERSHIP_COLUMNS),
            "deduped_documents": growth.update_representatives(
                representatives, batch_docs, merges
            ),
        }
        segment = release.folder / "fingerprints"
        index, _ = run_concurrently(
            spark,
            lambda: batch.write_segment(segment),
            lambda: release.write(parquet=tables),
        )
    counts |= dict(
        release.table("changes").groupBy("change").count().collect(),
        document_rows=release.rows("changes"),
    )
    return release.publish(
        "dedup_update",
        earlier_release=str(earlier.folder),
        index=asdict(index),
        counts=counts,
        parameters=asdict(options),
        redistribution=earlier.manifest.get("redistribution"),
    )


def _load_or_build_index(
    earlier: Release, release: Release, settings: DedupSettings
) -> SimilarityIndex:
    """Load the earlier release's index or, if it has none, build one from its `fingerprints` audit table."""
    if index := SimilarityIndex.of(earlier):
        index.require_settings(settings)
        return index
    if (
        not set(FINGERPRINT_COLUMNS)
        <= earlier.manifest["tables"].get("fingerprints", {}).get("columns", {}).keys()
    ):
        raise DataQualityError(
            f"{earlier.folder} stores no fingerprints to update from"
        )
    fingerprints = earlier.table("fingerprints")
    index = SimilarityIndex(
        DedupSettings(**earlier.manifest["parameters"]["settings"]),
        get_shuffle_partitions(fingerprints),
    )
    index.require_settings(settings)
    return index.founded(fingerprints, release.folder / "fingerprints" / "earlier")
