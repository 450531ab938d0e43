"""Queries on crawl indexes, web archives and page text."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.crawl import blocks, captures, records
from proofmill.operators.crawl.captures import RANGE_KEY
from proofmill.operators.distribution import ensure_parallelism
from proofmill.sources.tables import (
    CRAWL_CAPTURES,
    PAGES,
    STORED_OBJECTS,
    WEB_DOCUMENTS,
)


def check_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations in the capture manifest without reading any archives."""
    return captures.check_captures(CRAWL_CAPTURES.load(spark, folder))


def select_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Select the earliest HTML captures of each target URL, up to the requested count."""
    selected_df = captures.select_captures(CRAWL_CAPTURES.load(spark, folder))
    return selected_df.select(
        "crawl_id",
        "target_url",
        "capture_rank",
        "capture_timestamp",
        *RANGE_KEY,
        "shortfall"
    )


def capture_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Return target URLs with fewer usable captures in the index than requested, including those with none."""
    index_df = CRAWL_CAPTURES.load(spark, folder)
    return captures.capture_shortfalls(index_df, captures.select_captures(index_df))


def read_warc_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Read each indexed WARC record by byte range and verify it against its index row."""
    ranges_df = records.deduplicate_ranges(CRAWL_CAPTURES.load(spark, folder))
    verified_df = records.verify_records(
        records.extract_ranges(ranges_df, STORED_OBJECTS.load(spark, folder))
    )
    header_columns = ("warc_record_id", "warc_date", "http_content_type")
    return verified_df.select(
        *RANGE_KEY,
        "url",
        "capture_timestamp",
        "outcome",
        *header_columns,
        "html_size",
        "html_sha256"
    )


def html_text_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Extract text blocks from raw HTML pages."""
    split_pages_df = blocks.split_pages(
        ensure_parallelism(PAGES.load(spark, folder), "page_id")
    )
    return blocks.explode_blocks(split_pages_df).select(
        "page_id", "block_index", "title", "body", "block_chars"
    )


def source_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document snapshot's source WARC records with their text block counts."""
    return blocks.source_records(WEB_DOCUMENTS.load(spark, folder))


def source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the document snapshot's coverage: block, record, URL and domain counts, and date range."""
    return blocks.source_summary(WEB_DOCUMENTS.load(spark, folder))
