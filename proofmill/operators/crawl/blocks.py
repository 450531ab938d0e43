"""Split HTML pages into text blocks and summarize their provenance."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from proofmill.functions.arrow import kernel_column
from proofmill.functions.sql import exprs, let, is_in
from proofmill.functions.text import (
    normalize_whitespace,
    parse_iso_date,
    trim_whitespace,
    url_host,
)
from proofmill.kernels import archives, markup
from proofmill.kernels.html_tree import HEADING_TAGS, PageParser, tags

# Blocks are extracted from the text of these elements, and from image alt text and meta descriptions.
_CANDIDATE_TAGS = sorted(
    HEADING_TAGS
    | tags(
        "title article main p li div section figcaption caption blockquote th td pre code summary"
    )
)
_DESCRIPTION = """CASE WHEN node.tag = 'img' THEN node.attributes['alt']
    WHEN node.tag = 'meta' AND (node.attributes['name'] = 'description'
        OR node.attributes['property'] IN ('og:title', 'og:description')) THEN node.attributes['content'] END"""

_CAPTURE_COLUMNS = (
    "crawl_id",
    "target_url",
    "capture_url",
    "capture_timestamp",
    "domain",
    "warc_record_id",
    "warc_date",
    "warc_filename",
    "warc_offset",
    "warc_length",
    "warc_digest",
    "http_content_type",
)


@dataclass(frozen=True)
class BlockSettings:
    """Block extraction settings: minimum block length, maximum blocks per page and an optional full HTML parser."""

    min_chars: int = 80
    max_blocks: int = 200
    parser: PageParser | None = None


def _extract_block_texts(min_chars: int) -> str:
    """Build a SQL expression that extracts texts of at least `min_chars` characters from a flattened `page`.

    A candidate node that contains another qualifying candidate keeps only its own text. Nodes are in
    document order, so it is enough to check whether it contains the next one.
    """
    length_expr = f"if({is_in('node.tag', _CANDIDATE_TAGS)}, node.chars, length({normalize_whitespace(_DESCRIPTION)}))"
    own_text_expr = f"if(get(long_nodes, at + 1).number <= node.last_inside, node.own_text, {_DESCRIPTION})"
    text_expr = f"coalesce({normalize_whitespace(own_text_expr)}, string(substring(all_text, node.start + 1, node.stop - node.start)))"
    texts_expr = let(
        "all_text", "page.text", f"transform(long_nodes, (node, at) -> {text_expr})"
    )
    candidates_expr = let(
        "long_nodes",
        f"filter(page.nodes, node -> {length_expr} >= {min_chars})",
        texts_expr,
    )
    return f"filter({candidates_expr}, candidate -> length(candidate) >= {min_chars})"


def split_pages(
    pages: DataFrame, settings: BlockSettings = BlockSettings()
) -> DataFrame:
    """Replace each page's `html` column (string or binary) with its `title` and an array of `blocks`.

    Nested content is emitted once, and identical blocks are deduplicated within a page. No shuffle is required.
    """
    page_col = kernel_column(
        markup.flatten_pages,
        markup.PAGE_TYPE,
        "make_valid_utf8(string(html))",
        parser=settings.parser,
    )
    title_expr = "get(filter(page.nodes, node -> node.tag = 'title'), 0).own_text"
    return pages.withColumn("page", page_col).selectExpr(
        *(column for column in pages.columns if column != "html"),
        f"coalesce({trim_whitespace(title_expr)}, '') AS title",
        f"slice(array_distinct({_extract_block_texts(max(settings.min_chars, 1))}), 1, {settings.max_blocks}) AS blocks",
    )


def explode_blocks(pages: DataFrame) -> DataFrame:
    """Explode split pages into one row per block, with `block_index`, `body` and `block_chars`."""
    blocks = pages.selectExpr("*", "posexplode(blocks) AS (position, body)")
    indexed_blocks = blocks.selectExpr(
        "*", "bigint(position) AS block_index", "bigint(length(body)) AS block_chars"
    )
    return indexed_blocks.drop("blocks", "position")


def build_crawl_documents(pages: DataFrame) -> DataFrame:
    """Build one document per block of verified, split pages. IDs depend only on the record ID and block index."""
    capture_date_expr = "concat_ws('-', left(capture_timestamp, 4), substr(capture_timestamp, 5, 2), substr(capture_timestamp, 7, 2))"
    digest_col = kernel_column(
        archives.blake2b_hex,
        "string",
        "concat(warc_record_id, ':', block_index)",
        digest_size=12,
    )
    return (
        explode_blocks(pages)
        .withColumnsRenamed({"url": "capture_url", "digest": "warc_digest"})
        .withColumn("id_digest", digest_col)
        .selectExpr(
            "concat('cc-', id_digest) AS doc_id",
            "'common-crawl' AS source",
            rf"regexp_replace(trim(TRAILING '.' FROM lower({url_host('capture_url')})), r'^www\.', '') AS domain",
            f"coalesce({parse_iso_date('left(warc_date, 10)')}, {parse_iso_date(capture_date_expr)}, DATE '1970-01-01') AS crawled_at",
            "title",
            "body",
            "block_index",
            "block_chars",
            *(column for column in _CAPTURE_COLUMNS if column != "domain"),
        )
    )


def source_records(documents: DataFrame, unique: bool = False) -> DataFrame:
    """Return the documents' source WARC records, each with its block count as `text_block_rows`.

    Set `unique` if the documents are already deduplicated, so counts can be pre-aggregated before the shuffle.
    """
    crawled_documents = documents.filter("warc_record_id != ''")
    block_count_expr = "count(doc_id)" if unique else "count(DISTINCT doc_id)"
    return crawled_documents.groupBy(*_CAPTURE_COLUMNS).agg(
        *exprs(f"{block_count_expr} AS text_block_rows")
    )


def source_summary(documents: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of blocks, records, URLs and domains, and the capture date range."""
    return documents.agg(
        *exprs(
            "count(DISTINCT doc_id) AS text_block_rows",
            "count(DISTINCT nullif(warc_record_id, '')) AS warc_record_rows",
            "count(DISTINCT nullif(capture_url, '')) AS capture_url_rows",
            "count(DISTINCT domain) AS domain_rows",
            "count(DISTINCT nullif(target_url, '')) AS target_url_rows",
            "min(crawled_at) AS earliest_capture_date",
            "max(crawled_at) AS latest_capture_date",
        )
    )
