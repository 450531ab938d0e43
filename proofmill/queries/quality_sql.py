"""DuckDB SQL for the primary key check and the object store queries."""

from proofmill.queries.claims_sql import CLAIM_MATERIALS
from proofmill.queries.quality import KEY_COLUMNS
from proofmill.queries.text_sql import blank, trimmed

CHECK_KEYS = "UNION ALL".join(f"""
SELECT '{table.name}' AS table_name, '{key}' AS key_column, count(*) AS total_rows,
    count(*) - count({key}) AS null_keys, count(DISTINCT {key}) AS distinct_keys,
    count(DISTINCT {key}) FILTER (uses > 1) AS repeated_keys, count(*) = count(DISTINCT {key}) AS passed
FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS uses FROM {table.name})
""" for table, key in KEY_COLUMNS)

REFERENCED_OBJECTS = f"""
WITH locators AS (
    SELECT bucket, unnest([object_key, annotation_key]) AS object_key FROM ({CLAIM_MATERIALS})
    UNION ALL SELECT 'asset-store', {trimmed('content_path')} FROM media_assets WHERE NOT {blank('content_path')}
    UNION ALL SELECT 'asset-origin', source_uri FROM media_assets
    UNION ALL SELECT file.bucket, file.object_key FROM (SELECT unnest(evidence_files) AS file FROM audit_projects)
    UNION ALL SELECT 'crawl-archive', warc_filename FROM crawl_captures
)
SELECT bucket, object_key, sha256(content) AS sha256, octet_length(content) AS byte_size, reference_count
FROM stored_objects JOIN (SELECT *, count(*) AS reference_count FROM locators GROUP BY ALL) USING (bucket, object_key)
"""

_PARENT_NODES_SQL = """SELECT left(prefix, {level}) AS prefix, {level} AS level, sum(object_count)::BIGINT AS object_count,
        sum(byte_size)::BIGINT AS byte_size, sha256(string_agg(digest, '' ORDER BY child.prefix)) AS digest
    FROM {children} AS child GROUP BY 1"""

OBJECT_STORE_DIGEST_TREE = f"""
WITH entries AS (
    SELECT sha256(bucket || '/' || object_key) || sha256(content) AS entry, octet_length(content) AS size
    FROM stored_objects
), leaves AS (
    SELECT left(entry, 3) AS prefix, 3 AS level, count(*) AS object_count, sum(size)::BIGINT AS byte_size,
        sha256(string_agg(entry, '' ORDER BY entry)) AS digest
    FROM entries GROUP BY 1
), twigs AS (
    {_PARENT_NODES_SQL.format(level=2, children='leaves')}
), branches AS (
    {_PARENT_NODES_SQL.format(level=1, children='twigs')}
)
FROM leaves UNION ALL FROM twigs UNION ALL FROM branches
UNION ALL SELECT '', 0, coalesce(sum(object_count), 0)::BIGINT, coalesce(sum(byte_size), 0)::BIGINT,
    sha256(coalesce(string_agg(digest, '' ORDER BY prefix), ''))
FROM branches
"""
