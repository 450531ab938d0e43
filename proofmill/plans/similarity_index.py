"""Look up, ingest and remove documents in a persisted similarity index, and compact its segments."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from proofmill.errors import DataQualityError
from proofmill.operators.dedup.index import (
    DOCUMENTS,
    IngestBatch,
    SimilarityIndex,
    look_up_deleted,
)
from proofmill.operators.dedup.matches import verdicts
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.distribution import get_shuffle_partitions
from proofmill.plans.web_dedup import read_validated_documents
from proofmill.scratch import materialize, scratch_scope
from proofmill.session import run_concurrently
from proofmill.sources.files import Source, read_table
from proofmill.sources.releases import (
    Release,
    current_release,
    new_release,
    require_release,
)
from proofmill.sources.tables import Table

_JOB = "similarity_index"
_TAKEDOWN = Table("takedown", {"doc_id": "string"})


def load_current_index(spark: SparkSession, folder: str) -> SimilarityIndex | None:
    """Load the index of the current release in `folder`, or return None if nothing has been published there."""
    if (release := current_release(spark, folder)) is None:
        return None
    if (index := SimilarityIndex.of(release)) is None:
        raise DataQualityError(f"{release.folder} holds no similarity index")
    return index


def _require_index(spark: SparkSession, folder: str) -> SimilarityIndex:
    if (index := load_current_index(spark, folder)) is None:
        raise DataQualityError(f"{folder} holds no similarity index")
    return index


def _require_rewritable_index(spark: SparkSession, folder: str) -> SimilarityIndex:
    if (job := require_release(spark, folder).manifest["job"]) != _JOB:
        raise DataQualityError(
            f"{folder} holds releases of {job}, whose tables a rewritten index would hide"
        )
    return _require_index(spark, folder)


def _require_unchanged(
    spark: SparkSession, folder: str, index: SimilarityIndex | None
) -> None:
    if load_current_index(spark, folder) != index:
        raise DataQualityError(
            "another run changed the index in the meantime; start this one again"
        )


def look_up(
    spark: SparkSession,
    folder: str,
    source: Source,
    settings: DedupSettings = DedupSettings(),
) -> DataFrame:
    """Return the documents' match verdicts without modifying the index, which may belong to a deduplicated release."""
    index = _require_index(spark, folder)
    index.require_settings(settings)
    return verdicts(IngestBatch(index, read_validated_documents(spark, source)))


def ingest(
    spark: SparkSession,
    folder: str,
    source: Source,
    settings: DedupSettings = DedupSettings(),
    buckets: int | None = None,
) -> Release:
    """Add documents to the index and publish it with their `verdicts` as the next release in `folder`.

    The first batch creates the index with `buckets` buckets, by default one per shuffle partition. Each later batch
    appends a new segment without modifying existing files. Ingestion is atomic and idempotent: a failed batch changes
    nothing, and a repeated batch adds nothing and gets the same verdicts.
    """
    documents = read_validated_documents(spark, source)
    current_index = load_current_index(spark, folder)
    index = current_index or SimilarityIndex(
        settings, buckets or get_shuffle_partitions(documents)
    )
    index.require_settings(settings)
    with scratch_scope(spark):
        batch = IngestBatch(index, documents)
        release = new_release(spark, folder)
        updated_index, _ = run_concurrently(
            spark,
            lambda: batch.write_segment(release.folder / "fingerprints"),
            lambda: release.write(parquet={"verdicts": verdicts(batch)}),
        )
    _require_unchanged(spark, folder, current_index)
    counts = {"document_rows": release.rows("verdicts"), "added_rows": batch.new_count}
    return release.publish(_JOB, index=asdict(updated_index), counts=counts)


def compact(spark: SparkSession, folder: str, buckets: int | None = None) -> Release:
    """Compact the index into fewer segments and publish it with a `growth` table as the next release in `folder`.

    A lookup opens one file per segment and bucket, so run this every few batches; it rewrites only the newest, small
    segments. If `buckets` is given, the whole index is rebucketed, which lets it scale beyond its initial bucket
    count. Compaction never changes verdicts. No files are deleted: the manifest lists the `retired_segments`, which
    only earlier releases still need. A failed run leaves the index unchanged.
    """
    index = _require_rewritable_index(spark, folder)
    release = new_release(spark, folder)
    compacted = index.compacted(spark, release.folder / "fingerprints", buckets)
    release.write(parquet={"growth": compacted.growth(spark)})
    (doc_count,) = (
        release.table("growth").selectExpr("coalesce(sum(document_count), 0)").first()
    )
    if doc_count != sum(index.sizes):
        raise DataQualityError(
            f"the segments hold {doc_count} documents, but {sum(index.sizes)} were added"
        )
    _require_unchanged(spark, folder, index)
    retired = [
        segment for segment in index.segments if segment not in compacted.segments
    ]
    return release.publish(
        _JOB,
        index=asdict(compacted),
        counts={"document_rows": doc_count},
        retired_segments=retired,
    )


def remove_documents(spark: SparkSession, folder: str, takedown: Source) -> Release:
    """Remove each `doc_id` listed in `takedown` from the index and publish it as the next release in `folder`.

    Duplicates often remain under other IDs, so the `withdrawn` table gives each removed document's verdict against the
    remaining index, with its closest match. IDs not in the index go to `unknown_ids`, so a takedown is idempotent.
    Later verdicts are computed as if the documents had never been indexed; re-ingesting one adds it as a new document.
    The cost grows with the age of the oldest removed document, so batch takedown requests. No files are deleted: to
    permanently erase the fingerprints, delete the `retired_segments` listed in this and all earlier manifests.
    """
    index = _require_rewritable_index(spark, folder)
    release = new_release(spark, folder)
    with scratch_scope(spark):
        doc_ids = materialize(
            read_table(spark, takedown, _TAKEDOWN).distinct(), "takedown"
        )
        removed = index.stored(DOCUMENTS).fetch(doc_ids)
        updated_index = index.without(removed, release.folder / "fingerprints")
        verdicts_df = verdicts(look_up_deleted(removed, index, updated_index)).drop(
            "delivery"
        )
        release.write(
            parquet={
                "withdrawn": verdicts_df,
                "unknown_ids": doc_ids.join(removed, "doc_id", "left_anti"),
            }
        )
    _require_unchanged(spark, folder, index)
    retired = [
        segment for segment in index.segments if segment not in updated_index.segments
    ]
    counts = {
        "document_rows": sum(updated_index.sizes),
        "withdrawn_rows": release.rows("withdrawn"),
    }
    return release.publish(
        _JOB, index=asdict(updated_index), counts=counts, retired_segments=retired
    )
