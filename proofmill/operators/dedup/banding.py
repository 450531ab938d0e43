"""Group documents into LSH band buckets and estimate the cost of generating candidate pairs."""

from pyspark.sql import DataFrame

from proofmill.errors import DataQualityError
from proofmill.functions.sql import exprs, pair_count
from proofmill.operators.distribution import TILE_ROWS, skew_safe_join, paginate
from proofmill.operators.quality import union_by_name
from proofmill.operators.sieve import (
    KeyFilter,
    build_key_filter,
    build_duplicate_key_filter,
)

DEFAULT_PAIR_BUDGET = 1_000_000

_BUCKET_NAME = "format_string('%03d:%016x', band_index, bucket)"


def find_colliding_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per distinct set and band in which it collides, with the bucket size as `bucket_sets`."""
    memberships = shingle_sets.selectExpr(
        "row_id", "set_rows", "posexplode(bands) AS (band_index, bucket)"
    )
    return filter_shared_buckets(
        build_duplicate_key_filter(memberships, "bucket").passed(memberships)
    )


def filter_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Keep memberships of buckets with more than one set, adding the set count as `bucket_sets`."""
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(*exprs("count(*) AS bucket_sets"))
        .filter("bucket_sets > 1")
    )
    return skew_safe_join(
        memberships.drop("bucket_sets"), shared_buckets, "bucket", "inner"
    )


def drop_duplicate_buckets(memberships: DataFrame, size_column: str) -> DataFrame:
    """Deduplicate small buckets with identical members, keeping the earliest band, since they yield the same pairs.

    Near-duplicates collide in most bands, so their shingles would otherwise be shuffled once per band.
    """
    member_columns = ", ".join(memberships.drop("band_index", "bucket").columns)
    deduplicated = (
        memberships.filter(f"{size_column} <= {TILE_ROWS}")
        .groupBy("band_index", "bucket")
        .agg(*exprs(f"sort_array(collect_list(struct({member_columns}))) AS members"))
        .groupBy("members")
        .agg(
            *exprs(
                "min(band_index) AS band_index", "min_by(bucket, band_index) AS bucket"
            )
        )
        .selectExpr("band_index", "bucket", "inline(members)")
    )
    return union_by_name(
        deduplicated, memberships.filter(f"{size_column} > {TILE_ROWS}")
    )


def prefilter_by_buckets(
    shingle_sets: DataFrame, bucket_filter: KeyFilter
) -> DataFrame:
    """Keep sets with a band matching `bucket_filter`, without shuffling the sets. False positives are possible."""
    memberships = bucket_filter.passed(
        shingle_sets.selectExpr("set_key", "explode(bands) AS bucket")
    )
    return build_key_filter(shingle_sets, memberships.select("set_key")).passed(
        shingle_sets
    )


def explode_bands(
    sketches: DataFrame, *extra_columns: str, unique: bool = False
) -> DataFrame:
    """Return one `bucket` row per band for each document with shingles. Set `unique` to skip deduplication."""
    documents = sketches.filter("set_key IS NOT NULL").select(
        "doc_id", *extra_columns, "bands"
    )
    documents = documents if unique else documents.distinct()
    return documents.selectExpr(
        "doc_id", *extra_columns, "posexplode(bands) AS (band_index, bucket)"
    )


def bucket_sizes(memberships: DataFrame, at_least: int = 2) -> DataFrame:
    """Compute `member_count` per bucket. By default, only buckets with collisions are returned."""
    sizes = memberships.groupBy("band_index", "bucket").agg(
        *exprs("count(*) AS member_count")
    )
    return sizes.filter(f"member_count >= {at_least}")


def collision_buckets(
    memberships: DataFrame, sizes: DataFrame, page_size: int | None = None
) -> DataFrame:
    """List the member documents and their domains for each bucket in `sizes`.

    If `page_size` is set, larger buckets are paginated into rows numbered by `page`, each listing at most
    that many members in `doc_id` order. Counts always describe the whole bucket.
    """
    members = build_key_filter(memberships, sizes.select("bucket")).passed(memberships)
    last_page = f"(member_count - 1) div {page_size}" if page_size else "0L"
    # Including page in the join key lets the groupBy reuse the partitioning, so members are shuffled only once.
    pages = (
        paginate(
            members,
            "bucket",
            ["doc_id"],
            page_size,
            sizes.selectExpr("bucket", "member_count AS count"),
        )
        .join(
            sizes.selectExpr("*", f"explode(sequence(0L, {last_page})) AS page"),
            ["band_index", "bucket", "page"],
        )
        .groupBy("band_index", "bucket", "member_count", "page")
        .agg(
            *exprs("collect_list(doc_id) AS doc_ids", "collect_set(domain) AS domains")
        )
        .selectExpr(
            "band_index",
            f"{_BUCKET_NAME} AS lsh_band",
            "page",
            "member_count",
            "sort_array(doc_ids) AS member_doc_ids",
            "sort_array(domains) AS member_domains",
            f"{pair_count('member_count')} AS pair_slots",
        )
    )
    return pages if page_size else pages.drop("page")


def build_pair_budget_report(
    sizes: DataFrame, budget: int = DEFAULT_PAIR_BUDGET
) -> DataFrame:
    """Build a one-row report comparing the total candidate pair count with `budget`, using only bucket sizes."""
    totals = sizes.agg(
        *exprs(
            f"coalesce(sum({pair_count('member_count')}), 0) AS candidate_pair_slots",
            "coalesce(max(member_count), 0) AS largest_bucket_size",
            f"max_by({_BUCKET_NAME}, struct(member_count, bucket)) AS largest_bucket",
        )
    )
    return totals.selectExpr(
        "*",
        f"{pair_count('largest_bucket_size')} AS largest_bucket_pair_slots",
        f"{budget}L AS budget",
        f"candidate_pair_slots <= {budget}L AS within_budget",
    )


def require_within_budget(budget_report: DataFrame) -> dict:
    """Return the report as a dict, or raise `DataQualityError` naming the largest bucket if it is over budget."""
    report = budget_report.first()
    if not report.within_budget:
        raise DataQualityError(
            f"pairing needs {report.candidate_pair_slots} slots, above the budget of {report.budget}; the largest "
            f"bucket, {report.largest_bucket}, holds {report.largest_bucket_size} documents"
        )
    return report.asDict()
