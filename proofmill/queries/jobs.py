"""End-to-end jobs as queries: each publishes a release in the shared scratch directory and returns its main table.

Recorded OCR lines and model responses are replayed instead of calling the live services.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofmill.operators.assets.snapshots import mirror_downloader
from proofmill.operators.crawl.captures import RANGE_KEY
from proofmill.operators.evidence_graph.analysis import REPORTS
from proofmill.operators.governance.cases import merge_context_pages
from proofmill.operators.quality import union_by_name
from proofmill.plans import (
    archive_index,
    asset_snapshot,
    case_governance,
    claim_disposition,
    crawl,
    dedup_update,
    evidence_graph,
    range_fetch,
    similarity_index,
    store_pin,
    training_release,
    web_dedup,
)
from proofmill.plans import procurement_audit as audit
from proofmill.plans.services import Services
from proofmill.plans.web_dedup import DedupOptions
from proofmill.scratch import scratch_path
from proofmill.sources import catalog, tables
from proofmill.sources.releases import Release

_CLUSTER_COLUMNS = ("representative_doc_id", "cluster_id", "cluster_size")
_NEWLY_CRAWLED = "(crawled_at >= DATE '2025-10-01') IS TRUE"
_BATCH_START_DATES = ("2025-07-01", "2025-12-01", "2025-12-29")


def _get_job_paths(
    spark: SparkSession, folder: str, *inputs: tables.Table
) -> list[str]:
    """Return the input table paths, followed by a new output directory."""
    return [*(table.path(folder) for table in inputs), scratch_path(spark, "release")]


def _size_pair_budget(
    spark: SparkSession, folder: str, table: tables.Table, docs_per_row: int = 1
) -> DedupOptions:
    """Return dedup options with a pair budget large enough for the input, regardless of row content."""
    return DedupOptions().with_budget_for(
        table.load(spark, folder).count() * docs_per_row
    )


def _build_replay_services(folder: str) -> Services:
    return Services(
        ocr_log=tables.OCR_LINES.path(folder),
        response_log=tables.MODEL_RESPONSES.path(folder),
    )


def _run_evidence_graph(spark: SparkSession, folder: str, profile: str) -> Release:
    paths = _get_job_paths(spark, folder, tables.CLAIMS, tables.STORED_OBJECTS)
    options = evidence_graph.GraphOptions(profile)
    return evidence_graph.run(
        spark,
        *paths,
        tables.PHOTO_LABELS.path(folder),
        options,
        _build_replay_services(folder),
    )


def web_dedup_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the representative document of each near-duplicate cluster."""
    options = _size_pair_budget(spark, folder, tables.WEB_DOCUMENTS)
    release = web_dedup.run(
        spark, *_get_job_paths(spark, folder, tables.WEB_DOCUMENTS), options
    )
    return release.table("deduped_documents").select(
        *_CLUSTER_COLUMNS,
        "source",
        "domain",
        "crawled_at",
        "title",
        "body",
        "capture_url",
        "warc_record_id",
        "token_count",
    )


def dedup_release_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document changes from incrementally adding documents crawled since October 2025 to a base release."""
    documents = tables.WEB_DOCUMENTS.load(spark, folder)
    output_dir = scratch_path(spark, "release")
    options = replace(
        _size_pair_budget(spark, folder, tables.WEB_DOCUMENTS), clusters_only=True
    )
    base_release = web_dedup.run(
        spark, documents.filter(f"NOT {_NEWLY_CRAWLED}"), output_dir, options
    )
    return dedup_update.run(
        spark, base_release, documents.filter(_NEWLY_CRAWLED), output_dir, options
    ).table("changes")


def _ingest_batches(spark: SparkSession, folder: str, index_path: str) -> list[Release]:
    """Ingest all documents into an index in four batches, split by crawl date."""
    documents = tables.WEB_DOCUMENTS.load(spark, folder)
    batch_expr = " + ".join(
        f"if(crawled_at >= DATE '{start_date}', 1, 0)"
        for start_date in _BATCH_START_DATES
    )
    batches = (
        documents.filter(f"{batch_expr} = {batch_number}")
        for batch_number in range(len(_BATCH_START_DATES) + 1)
    )
    return [similarity_index.ingest(spark, index_path, batch) for batch in batches]


def similarity_index_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most similar earlier duplicate after ingesting four batches split by crawl date."""
    # Number the batches here because the index does not assign a number to an empty batch.
    releases = enumerate(
        _ingest_batches(spark, folder, scratch_path(spark, "index")), 1
    )
    return union_by_name(
        *(
            release.table("verdicts").withColumn("delivery", F.lit(batch_number))
            for batch_number, release in releases
        )
    )


def similarity_index_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount of new text in each ingested batch, read from the index after compaction."""
    _ingest_batches(spark, folder, index_path := scratch_path(spark, "index"))
    return similarity_index.compact(
        spark,
        index_path,
        similarity_index.load_current_index(spark, index_path).buckets,
    ).table("growth")


def similarity_index_takedown(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the domain with the most rows from a full index and return where duplicates of its texts remain."""
    documents = tables.WEB_DOCUMENTS.load(spark, folder)
    index_path = scratch_path(spark, "index")
    similarity_index.ingest(spark, index_path, documents)
    top_domain_df = (
        documents.groupBy("domain")
        .count()
        .dropna()
        .orderBy(F.desc("count"), "domain")
        .limit(1)
    )
    return similarity_index.remove_documents(
        spark, index_path, documents.join(top_domain_df, "domain", "left_semi")
    ).table("withdrawn")


def archive_index_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored archive record with its byte range and whether the crawl index covers it."""
    paths = _get_job_paths(spark, folder, tables.STORED_OBJECTS)
    return archive_index.run(spark, *paths, tables.CRAWL_CAPTURES.path(folder)).table(
        "records"
    )


def merged_range_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged requests that fetch all indexed ranges, with the bytes needed and received for each."""
    paths = _get_job_paths(spark, folder, tables.CRAWL_CAPTURES, tables.STORED_OBJECTS)
    return range_fetch.run(spark, *paths).table("requests")


def crawl_block_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text blocks, with provenance, of the selected captures in a crawl index."""
    release = crawl.snapshot_blocks(
        spark,
        *_get_job_paths(spark, folder, tables.CRAWL_CAPTURES, tables.STORED_OBJECTS),
    )
    return release.table("blocks").select(
        *RANGE_KEY,
        "block_index",
        "doc_id",
        "domain",
        "crawled_at",
        "title",
        "body",
        "capture_url",
        "warc_record_id",
    )


def crawl_dedup_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated text blocks of all archive ranges in a capture manifest."""
    paths = _get_job_paths(spark, folder, tables.CRAWL_CAPTURES, tables.STORED_OBJECTS)
    options = _size_pair_budget(
        spark, folder, tables.CRAWL_CAPTURES, crawl.CrawlOptions.blocks.max_blocks
    )
    deduped_df = crawl.deduplicate_crawl(spark, *paths, dedup=options).table(
        "deduped_documents"
    )
    return deduped_df.select(
        *_CLUSTER_COLUMNS, "domain", "crawled_at", "body", "capture_url", "token_count"
    )


def asset_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Sync local asset copies to their pinned hashes and return the action taken for each."""
    assets_path, store_path, snapshot_path = _get_job_paths(
        spark, folder, tables.MEDIA_ASSETS, tables.STORED_OBJECTS
    )
    download = mirror_downloader(tables.STORED_OBJECTS.load(spark, folder))
    return asset_snapshot.run(
        spark, assets_path, snapshot_path, download, local_store=store_path
    ).table("actions")


def object_store_digest_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Pin the whole object store with a digest tree, verify the store against it, and return the tree."""
    store_path, output_dir = _get_job_paths(spark, folder, tables.STORED_OBJECTS)
    pinned_release = store_pin.pin(spark, store_path, output_dir)
    store_pin.require_identical(
        store_pin.verify(
            spark, store_path, pinned_release, scratch_path(spark, "verification")
        )
    )
    return pinned_release.table("tree")


def training_data_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assets that are eligible for a training release."""
    release = training_release.run(
        spark,
        *_get_job_paths(spark, folder, tables.MEDIA_ASSETS, tables.STORED_OBJECTS),
    )
    metric_columns = ("content_sha256", "byte_size", "token_count", "quality_score")
    return release.table("training_release").select(
        "record_id", "modality", "split", "license_id", "source_uri", *metric_columns
    )


def case_evidence_governance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review state and full agent context of each valid case."""
    inputs = (
        tables.BUSINESS_CASES,
        tables.EVIDENCE_LINKS,
        tables.MEDIA_ASSETS,
        tables.STORED_OBJECTS,
    )
    *source_paths, output_dir = _get_job_paths(spark, folder, *inputs)
    release = case_governance.run(
        spark, case_governance.CaseSources(*source_paths), output_dir
    )
    return merge_context_pages(release.table("agent_context")).select(
        "case_id",
        "context_id",
        "account_id",
        "review_due_at",
        "evidence_count",
        "missing_evidence_count",
        "conflict_count",
        "stale_evidence_count",
        "rejected_asset_count",
        "risk_count",
        "evidence_ids",
        "context_text",
        "review_state",
    )


def evidence_graph_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each claim's file count, task count and packet status using only rule-based checks."""
    return _run_evidence_graph(spark, folder, "baseline").table("claim_summary")


def evidence_graph_semantic(spark: SparkSession, folder: str) -> DataFrame:
    """Return all nodes of the claim evidence graph, including model findings and review tasks."""
    return _run_evidence_graph(spark, folder, "semantic").table("evidence_nodes")


def evidence_sql_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return all review tasks in worklist order, queried in SQL using a published release's catalog and photo rule."""
    return catalog.query(
        _run_evidence_graph(spark, folder, "baseline"), REPORTS["worklist"]
    )


def claim_disposition_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommended disposition of each claim, with its reason and supporting facts."""
    paths = _get_job_paths(spark, folder, tables.CLAIMS, tables.STORED_OBJECTS)
    return claim_disposition.run(spark, *paths, _build_replay_services(folder)).table(
        claim_disposition.TABLE
    )


def procurement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit result for each valid tender."""
    paths = _get_job_paths(
        spark,
        folder,
        tables.AUDIT_PROJECTS,
        tables.EXPERT_SCORES,
        tables.STORED_OBJECTS,
    )
    return audit.run(spark, *paths, _build_replay_services(folder)).table(
        "audit_summary"
    )
