"""DuckDB SQL reference implementations of the crawl index and provenance queries."""

from proofmill.queries.text_sql import count_violations_sql, repeated

_RANGE_COLUMNS = ("warc_filename", "warc_offset", "warc_length")
_URL_PATTERN = "'(?i)^https?://([^/?#]*@)?[^/?#:@][^/?#@]*($|[/?#])'"
_VALIDATION_RULES = {
    "bad_crawl_id": "crawl_id LIKE 'CC-MAIN-%'",
    "bad_timestamp": "regexp_full_match(capture_timestamp, '[0-9]{14}')",
    "bad_url": f"regexp_matches(target_url, {_URL_PATTERN}) AND regexp_matches(url, {_URL_PATTERN})",
    "foreign_file": "starts_with(warc_filename, 'crawl-data/' || crawl_id || '/')",
    "bad_range": "warc_length > 0 AND warc_offset >= 0",
    "no_digest": "length(digest) > 0",
    "not_html_200": "status = 200 AND mime = 'text/html'",
}

CHECK_CAPTURES = count_violations_sql(
    **{
        name: f"crawl_captures WHERE NOT coalesce({rule}, false)"
        for name, rule in _VALIDATION_RULES.items()
    },
    repeated_range=repeated("crawl_captures", *_RANGE_COLUMNS),
)

SELECT_CAPTURES = f"""
WITH ranges AS (
    SELECT crawl_id, target_url, {', '.join(_RANGE_COLUMNS)}, min(capture_timestamp) AS capture_timestamp,
        max(coalesce(wanted_captures, 1)) AS asked
    FROM crawl_captures WHERE {' AND '.join(_VALIDATION_RULES.values())} GROUP BY ALL
)
SELECT crawl_id, target_url,
    (row_number() OVER (target ORDER BY capture_timestamp, {', '.join(_RANGE_COLUMNS)}))::INTEGER AS capture_rank,
    capture_timestamp, {', '.join(_RANGE_COLUMNS)},
    greatest(max(asked) OVER target - count(*) OVER target, 0)::INTEGER AS shortfall
FROM ranges
WINDOW target AS (PARTITION BY crawl_id, target_url)
QUALIFY capture_rank <= max(asked) OVER target
"""

SOURCE_RECORDS = """
SELECT crawl_id, target_url, capture_url, capture_timestamp, domain, warc_record_id, warc_date, warc_filename,
    warc_offset, warc_length, warc_digest, http_content_type, count(*) AS text_block_rows
FROM (SELECT DISTINCT * FROM web_documents) WHERE length(warc_record_id) > 0 GROUP BY ALL
"""

SOURCE_SUMMARY = """
SELECT count(*) AS text_block_rows, count(DISTINCT warc_record_id) FILTER (warc_record_id <> '') AS warc_record_rows,
    count(DISTINCT capture_url) FILTER (capture_url <> '') AS capture_url_rows, count(DISTINCT domain) AS domain_rows,
    count(DISTINCT target_url) FILTER (target_url <> '') AS target_url_rows,
    min(crawled_at) AS earliest_capture_date, max(crawled_at) AS latest_capture_date
FROM (SELECT DISTINCT * FROM web_documents)
"""

MERGED_RANGE_FETCH = f"""
WITH ranges AS (
    SELECT DISTINCT warc_filename, warc_offset // 8388608 AS region, warc_offset AS start,
        warc_offset::HUGEINT + warc_length AS stop
    FROM crawl_captures WHERE {' AND '.join(_VALIDATION_RULES.values())}
), reaches AS (
    SELECT own.*, max(earlier.stop) AS reach
    FROM ranges AS own LEFT JOIN ranges AS earlier ON own.warc_filename = earlier.warc_filename
        AND own.region = earlier.region AND (earlier.start, earlier.stop) < (own.start, own.stop)
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (start - reach > 1024) OVER (PARTITION BY warc_filename, region ORDER BY start) AS number
    FROM reaches
), requests AS (
    SELECT warc_filename, min(start) AS first, max(stop) AS last, list(stop) AS stops,
        sum(greatest(stop - greatest(start, reach), 0))::BIGINT AS wanted_bytes
    FROM numbered GROUP BY warc_filename, region, number
), replies AS (
    SELECT *, octet_length(content) AS size, content[least(first, size) + 1:least(last, size)::BIGINT] AS received
    FROM requests LEFT JOIN stored_objects ON bucket = 'crawl-archive' AND object_key = warc_filename
)
SELECT warc_filename, first AS request_offset, (last - first)::BIGINT AS request_length, len(stops) AS range_count,
    wanted_bytes, octet_length(received) AS received_bytes, sha256(received) AS received_sha256,
    len([stop FOR stop IN stops IF stop <= size]) AS complete_range_count
FROM replies
"""
