"""Fetch a manifest's archive ranges with coalesced requests, and report each request's expected and received bytes."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from proofmill.kernels.remote_files import RangeReader
from proofmill.operators.crawl import captures, fetching, records
from proofmill.operators.crawl.fetching import FetchSettings
from proofmill.operators.quality import require_empty
from proofmill.scratch import scratch_scope
from proofmill.sources.files import Source, read_table
from proofmill.sources.objects import ExportedBucket, is_object_table
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import CRAWL_CAPTURES, STORED_OBJECTS

_PROBLEM_EXPR = "CASE WHEN record_bytes IS NULL THEN 'missing_file' WHEN length(record_bytes) = 0 THEN 'short_range' END"
_TOTAL_COLUMNS = (
    "range_count",
    "complete_range_count",
    "wanted_bytes",
    "received_bytes",
)


def _reader(archives: Source | RangeReader, ranges: DataFrame) -> RangeReader:
    if callable(archives):
        return archives
    if not is_object_table(archives):
        return records.create_archive_reader(ranges.sparkSession, archives)
    objects = read_table(ranges.sparkSession, archives, STORED_OBJECTS)
    return ExportedBucket(
        objects,
        records.ARCHIVE_BUCKET,
        ranges.selectExpr("warc_filename AS object_key"),
    ).reader()


def run(
    spark: SparkSession,
    manifest: Source,
    archives: Source | RangeReader,
    output: str,
    settings: FetchSettings = FetchSettings(),
    strict: bool = False,
) -> Release:
    """Publish the `ranges` with their `record_bytes`, the `requests` that fetched them, and the `incomplete_ranges`.

    `archives` is a URL, a directory, an object table or a custom range reader. Each request is sent once
    and its bytes are written once. With `strict`, nothing is published if any range is incomplete.
    """
    captures_df = read_table(spark, manifest, CRAWL_CAPTURES)
    with scratch_scope(spark):
        ranges = records.deduplicate_ranges(captures_df)
        fetched = fetching.fetch_ranges(
            ranges, _reader(archives, ranges), settings, receipts=True
        )
        checked_ranges = fetched.selectExpr("*", f"{_PROBLEM_EXPR} AS problem")
        release = new_release(spark, output).write(parquet={"ranges": checked_ranges})
    incomplete = (
        release.table("ranges")
        .filter("problem IS NOT NULL")
        .select(*captures.RANGE_KEY, "url", "problem")
    )
    if strict:
        require_empty(incomplete, "some ranges are incomplete")
    release.write(
        parquet={
            "requests": release.table("ranges")
            .filter("receipt IS NOT NULL")
            .select("receipt.*")
        },
        csv={
            "incomplete_ranges": incomplete,
            "rejected_captures": captures.rejected_captures(captures_df),
        },
    )
    totals = (
        release.table("requests")
        .selectExpr(*(f"sum(CAST({name} AS DECIMAL(19)))" for name in _TOTAL_COLUMNS))
        .first()
    )
    counts = {name: int(total or 0) for name, total in zip(_TOTAL_COLUMNS, totals)}
    return release.publish("range_fetch", counts=counts, parameters=asdict(settings))
