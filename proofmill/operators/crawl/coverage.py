"""Measure a crawl index's coverage of archive records."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs
from proofmill.operators.crawl.captures import RANGE_KEY
from proofmill.operators.quality import union_by_name

REGION_BYTES = 8 << 20

_END_OFFSET = "CAST(warc_offset AS DECIMAL(20)) + warc_length"


def mark_indexed(
    records: DataFrame, captures: DataFrame, region_bytes: int = REGION_BYTES
) -> DataFrame:
    """Add an `indexed` flag that is true when a single capture's byte range fully contains the record.

    A record is covered if the maximum end offset of the ranges starting at or before it reaches the record's end, so
    a running maximum replaces a per-file range join. To avoid sorting a whole file's rows in one task, the window is
    partitioned by file region, and each region is seeded with the maximum end offset of the preceding regions.
    """
    region_expr = f"warc_offset div {region_bytes} AS region"
    ranges = (
        captures.dropna(subset=RANGE_KEY)
        .groupBy("warc_filename", *exprs("greatest(warc_offset, 0) AS warc_offset"))
        .agg(*exprs(f"max({_END_OFFSET}) AS listed_end"))
    )
    intervals = union_by_name(
        records.selectExpr("*", "true AS is_record"), ranges
    ).selectExpr("*", region_expr)
    preceding_window = "PARTITION BY warc_filename ORDER BY region ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    region_seeds = (
        intervals.groupBy("warc_filename", "region")
        .agg(*exprs("max(listed_end) AS furthest"))
        .selectExpr(
            "warc_filename",
            "region",
            "-1L AS warc_offset",
            f"max(furthest) OVER ({preceding_window}) AS listed_end",
        )
    )
    return (
        union_by_name(intervals, region_seeds)
        .selectExpr(
            "*",
            "max(listed_end) OVER (PARTITION BY warc_filename, region ORDER BY warc_offset) AS reach",
        )
        .filter("is_record")
        .selectExpr(*records.columns, f"(reach >= {_END_OFFSET}) IS TRUE AS indexed")
    )


def compute_file_coverage(records: DataFrame) -> DataFrame:
    """Count the total bytes, readable records, responses, unindexed responses and unreadable bytes per archive."""
    return records.groupBy("warc_filename").agg(
        *exprs(
            "sum(warc_length) AS byte_size",
            "count_if(readable) AS record_count",
            "count_if(warc_type = 'response') AS response_count",
            "count_if(warc_type = 'response' AND NOT indexed) AS unindexed_response_count",
            "sum(if(readable, 0, warc_length)) AS unreadable_bytes",
        )
    )
