"""Validate a crawl index and select captures from it."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import all_matches, exprs
from proofmill.functions.text import matches, url_host
from proofmill.operators.distribution import skew_safe_join, tile_index
from proofmill.operators.quality import (
    count_duplicate_keys,
    count_violations,
    union_by_name,
)

RANGE_KEY = ("warc_filename", "warc_offset", "warc_length")
_TARGET_KEY = ("crawl_id", "target_url")
_RANGES_PER_SORT = 100_000

_REQUIREMENTS = {
    "bad_crawl_id": "startswith(crawl_id, 'CC-MAIN-')",
    "bad_timestamp": matches("capture_timestamp", "[0-9]{14}"),
    "bad_url": f"{url_host('target_url')} != '' AND {url_host('url')} != ''",
    "foreign_file": "startswith(warc_filename, concat('crawl-data/', crawl_id, '/'))",
    "bad_range": "warc_length > 0 AND warc_offset >= 0",
    "no_digest": "digest != ''",
    "not_html_200": "status = 200 AND mime = 'text/html'",
}
_VIOLATIONS = {
    name: f"({requirement}) IS NOT TRUE" for name, requirement in _REQUIREMENTS.items()
}


def check_captures(captures: DataFrame) -> DataFrame:
    """Count validation failures and duplicate byte ranges in the crawl index."""
    return union_by_name(
        count_violations(captures, _VIOLATIONS),
        count_duplicate_keys(captures, RANGE_KEY, "repeated_range"),
    )


def filter_usable_captures(captures: DataFrame) -> DataFrame:
    """Return the well-formed index rows for HTML pages served with status 200."""
    return captures.filter(" AND ".join(_REQUIREMENTS.values()))


def rejected_captures(captures: DataFrame) -> DataFrame:
    """Return the index rows that fail validation, with their `violations`."""
    return captures.selectExpr("*", f"{all_matches(_VIOLATIONS)} AS violations").filter(
        "size(violations) > 0"
    )


def first_row_per_key(
    df: DataFrame, keys: tuple[str, ...], order_by: tuple[str, ...], *extra_aggs: str
) -> DataFrame:
    """Return the first row per key by `order_by`, plus any `extra_aggs`. The remaining columns break ties."""
    sort_columns = [
        *order_by,
        *(column for column in df.columns if column not in keys + order_by),
    ]
    first_rows = df.groupBy(*keys).agg(
        *exprs(f"min(struct({', '.join(sort_columns)})) AS first_row", *extra_aggs)
    )
    return first_rows.select("*", "first_row.*").drop("first_row")


def select_captures(
    captures: DataFrame, ranges_per_sort: int = _RANGES_PER_SORT
) -> DataFrame:
    """Select the earliest N captures per crawl and target, adding `capture_rank` and `shortfall`.

    N is the maximum `wanted_captures` among the target's usable rows, with null treated as 1. To handle skew,
    large targets are ranked in two stages: first within each slice, then across the top N of every slice.
    """
    ranges = first_row_per_key(
        filter_usable_captures(captures),
        _TARGET_KEY + RANGE_KEY,
        ("capture_timestamp",),
        "max(coalesce(wanted_captures, 1)) AS asked",
    )
    target_counts = ranges.groupBy(*_TARGET_KEY).agg(
        *exprs("max(asked) AS wanted", "count(*) AS available")
    )

    def rank_within(*partition_columns: str) -> str:
        window = f"PARTITION BY {', '.join(partition_columns)} ORDER BY capture_timestamp, {', '.join(RANGE_KEY)}"
        return f"row_number() OVER ({window})"

    return (
        skew_safe_join(ranges, target_counts, _TARGET_KEY, "inner")
        .selectExpr(
            "*",
            f"{tile_index(', '.join(RANGE_KEY), 'available', ranges_per_sort)} AS slice",
        )
        .selectExpr("*", f"{rank_within(*_TARGET_KEY, 'slice')} AS slice_rank")
        .filter("slice_rank <= wanted")
        .selectExpr("*", f"{rank_within(*_TARGET_KEY)} AS capture_rank")
        .filter("capture_rank <= wanted")
        .selectExpr(
            *captures.columns,
            "capture_rank",
            "int(greatest(wanted - available, 0)) AS shortfall",
        )
    )


def capture_shortfalls(captures: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the targets with fewer captures than requested, including those with no usable captures."""
    combined = union_by_name(
        captures.selectExpr(*_TARGET_KEY, "coalesce(wanted_captures, 1) AS asked"),
        selected.select(*_TARGET_KEY, "shortfall"),
    )
    target_counts = combined.groupBy(*_TARGET_KEY).agg(
        *exprs(
            "count(shortfall) AS selected_captures",
            "coalesce(max(shortfall), max(asked)) AS shortfall",
        )
    )
    return target_counts.filter("shortfall > 0")
