"""Rebuild a web archive index from the archive files and report the records missing from a crawl index."""

from pyspark.sql import DataFrame, SparkSession

from proofmill.operators.crawl import coverage
from proofmill.operators.crawl.captures import RANGE_KEY
from proofmill.operators.crawl.records import ARCHIVE_BUCKET
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import require_empty
from proofmill.scratch import materialize, scratch_scope
from proofmill.sources import warc
from proofmill.sources.files import Source, read_table
from proofmill.sources.journal import empty_dataframe
from proofmill.sources.objects import ExportedBucket, is_object_table
from proofmill.sources.releases import Release, new_release
from proofmill.sources.tables import CRAWL_CAPTURES, STORED_OBJECTS


def _read_records(spark: SparkSession, archives: Source) -> DataFrame:
    if not is_object_table(archives):
        return warc.read_split_records(spark, archives)
    exported = ExportedBucket(
        read_table(spark, archives, STORED_OBJECTS), ARCHIVE_BUCKET
    )
    records = warc.read_split_records(spark, exported.folder).withColumnRenamed(
        "warc_filename", "name"
    )
    resolved = skew_safe_join(records, exported.names, "name").selectExpr(
        "object_key AS warc_filename", *records.columns[1:]
    )
    return materialize(resolved, "records")


def run(
    spark: SparkSession,
    archives: Source,
    output: str,
    index: Source | None = None,
    strict: bool = False,
) -> Release:
    """Publish all `records` with their byte ranges, the `unreadable_spans`, and per-file index `coverage`.

    `archives` is a directory or an object table of archive files. Without an `index`, no record is marked
    as indexed. With `strict`, an unreadable span fails the job before anything is written.
    """
    captures = (
        empty_dataframe(spark, CRAWL_CAPTURES.schema)
        if index is None
        else read_table(spark, index, CRAWL_CAPTURES)
    )
    with scratch_scope(spark):
        records = _read_records(spark, archives)
        unreadable = records.filter("NOT readable").select(*RANGE_KEY)
        if strict:
            require_empty(unreadable, "some spans of the archives are unreadable")
        release = new_release(spark, output).write(
            parquet={"records": coverage.mark_indexed(records, captures)},
            csv={"unreadable_spans": unreadable},
        )
    release.write(
        parquet={"coverage": coverage.compute_file_coverage(release.table("records"))}
    )
    return release.declare_keys(records=RANGE_KEY[:2]).publish("archive_index")
