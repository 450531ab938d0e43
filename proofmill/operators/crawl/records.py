"""Read archive records by byte range and verify them against their index rows."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.functions.arrow import kernel_column
from proofmill.functions.sql import exprs, first_match
from proofmill.kernels import archives, remote_files
from proofmill.operators.crawl.captures import (
    RANGE_KEY,
    first_row_per_key,
    filter_usable_captures,
)
from proofmill.operators.crawl.fetching import slice_ranges_expr
from proofmill.operators.distribution import (
    skew_safe_join,
    ensure_parallelism,
    tile_index,
)
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.objects import select_bucket_objects, disable_broadcast

ARCHIVE_BUCKET = "crawl-archive"
MAX_HTML_BYTES = 5 * 1024 * 1024

_RANGES_PER_COPY = 1000


def deduplicate_ranges(captures: DataFrame) -> DataFrame:
    """Deduplicate usable index rows by byte range, keeping the first by URL, timestamp and digest."""
    return first_row_per_key(
        filter_usable_captures(captures),
        RANGE_KEY,
        ("url", "capture_timestamp", "digest"),
    )


def extract_ranges(
    ranges: DataFrame, objects: DataFrame, bucket: str = ARCHIVE_BUCKET
) -> DataFrame:
    """Add `record_bytes` from archives stored in an object table, or null if the archive is missing.

    Ranges are joined to their archive in bounded batches, so the archive's bytes are copied once
    per batch rather than once per range.
    """
    range_counts = ranges.groupBy("warc_filename").agg(
        *exprs("count(*) AS file_ranges")
    )
    batches = (
        skew_safe_join(ranges, range_counts, "warc_filename", "inner")
        .groupBy(
            "warc_filename",
            *exprs(
                f"{tile_index(', '.join(RANGE_KEY), 'file_ranges', _RANGES_PER_COPY)} AS batch"
            ),
        )
        .agg(*exprs(f"collect_list(struct({', '.join(ranges.columns)})) AS wanted"))
    )
    files = select_bucket_objects(objects, bucket).selectExpr(
        "object_key AS warc_filename", "content"
    )
    with_files = skew_safe_join(batches, disable_broadcast(files), "warc_filename")
    return ensure_parallelism(
        with_files.selectExpr(f"inline({slice_ranges_expr('0')})").select(
            "part.*", "record_bytes"
        ),
        *RANGE_KEY,
    )


def create_archive_reader(spark: SparkSession, root: str) -> remote_files.RangeReader:
    """Create a range reader for archives under a directory or an HTTP(S) base URL."""
    return remote_files.make_range_reader(
        root
        if root.startswith(remote_files.HTTP_PREFIXES)
        else SharedPath(spark, root).uri
    )


def verify_records(
    ranges: DataFrame, max_html_bytes: int = MAX_HTML_BYTES
) -> DataFrame:
    """Decode and validate each range's `record_bytes`, setting `outcome` to 'ok' or the first failed check.

    The record's headers and its `html` bytes are null unless the outcome is 'ok'.
    """
    outcome_expr = first_match(
        {
            "missing_file": "record_bytes IS NULL",
            "short_range": "length(record_bytes) < warc_length",
            "no_response": "response.body_size IS NULL",
            "too_large": f"response.body_size > {max_html_bytes}",
            "uri_mismatch": "response.warc_target_uri != url",
            "digest_mismatch": "upper(element_at(split(response.warc_payload_digest, ':', 2), -1)) != upper(digest)",
            "no_record_id": "response.warc_record_id = ''",
            "not_html": (
                "lower(substring_index(response.warc_identified_payload_type, ';', 1)) != 'text/html' "
                "AND NOT contains(lower(response.http_content_type), 'text/html')"
            ),
        },
        "ok",
    )
    response_col = kernel_column(
        archives.read_responses,
        archives.RESPONSE_TYPE,
        "record_bytes",
        inflates=True,
        max_body_bytes=max_html_bytes,
    )
    return (
        ranges.withColumn("response", response_col)
        .selectExpr(
            "*",
            f"{outcome_expr} AS outcome",
            "if(outcome = 'ok', response, NULL) AS verified",
        )
        .selectExpr(
            *(column for column in ranges.columns if column != "record_bytes"),
            "outcome",
            "verified.warc_record_id",
            "verified.warc_date",
            "verified.http_content_type",
            "verified.body_size AS html_size",
            "sha2(verified.body, 256) AS html_sha256",
            "verified.body AS html",
        )
    )
