"""DuckDB SQL reference implementations of the asset resolution and snapshot queries."""

from proofmill.queries.text_sql import blank, trimmed

_CATALOG_CTE = f"""
WITH catalog AS (
    SELECT *, nullif({trimmed('content_path')}, '') AS path, coalesce(lower({trimmed('expected_sha256')}), '') AS pin,
        nullif({trimmed('content_base64')}, '') AS encoded, count(*) OVER (PARTITION BY record_id) AS id_uses
    FROM (SELECT DISTINCT * FROM media_assets)
), store AS (
    SELECT object_key, content FROM stored_objects WHERE bucket = 'asset-store'
), listed AS (
    SELECT catalog.*, store.content AS stored, regexp_matches(path, '^/|(^|/)[.][.](/|$)') AS unsafe
    FROM catalog LEFT JOIN store ON object_key = path
)"""

ASSET_PAYLOADS = f"""{_CATALOG_CTE}, resolved AS (
    SELECT *, CASE WHEN path IS NOT NULL THEN 'path' WHEN encoded IS NOT NULL THEN 'base64' ELSE 'text' END AS origin,
        CASE WHEN path IS NOT NULL THEN stored WHEN encoded IS NULL THEN encode(coalesce(text, ''))
            WHEN regexp_full_match(encoded, '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}[A-Za-z0-9+/=]=)?')
            THEN from_base64(encoded) END AS payload
    FROM listed
)
SELECT record_id, origin,
    CASE WHEN {blank('record_id')} OR id_uses > 1 THEN 'bad_id'
        WHEN coalesce(modality, '') NOT IN ('audio', 'document', 'image', 'text') THEN 'unsupported_modality'
        WHEN payload IS NULL THEN if(origin = 'path', 'missing_object', 'bad_base64')
        WHEN pin NOT IN ('', sha256(payload)) THEN 'hash_mismatch' ELSE 'ok' END AS status,
    sha256(payload) AS content_sha256, octet_length(payload) AS byte_size
FROM resolved
"""

VERIFY_ASSET_SNAPSHOT = f"""{_CATALOG_CTE}
SELECT record_id, path AS object_key,
    CASE WHEN unsafe THEN 'unsafe_path' WHEN stored IS NULL THEN 'missing'
        WHEN sha256(stored) <> pin THEN 'hash_mismatch'
        WHEN octet_length(stored) <> expected_bytes THEN 'size_mismatch' ELSE 'verified' END AS status,
    if(unsafe, NULL, sha256(stored)) AS actual_sha256, if(unsafe, NULL, octet_length(stored)) AS actual_bytes
FROM listed WHERE path IS NOT NULL
UNION ALL
SELECT NULL, object_key, 'unlisted', sha256(content), octet_length(content)
FROM store ANTI JOIN catalog ON object_key = path
"""

ASSET_SNAPSHOT_REFRESH = f"""{_CATALOG_CTE}, decided AS (
    SELECT listed.*, source.content AS download,
        CASE WHEN unsafe THEN 'unsafe_path' WHEN sha256(stored) = pin THEN 'kept'
            WHEN source.content IS NULL THEN 'source_missing'
            WHEN octet_length(source.content) > 5242880 THEN 'too_large'
            WHEN sha256(source.content) <> pin THEN 'hash_mismatch' ELSE 'fetched' END AS action
    FROM listed LEFT JOIN stored_objects source ON source.bucket = 'asset-origin' AND source.object_key = source_uri
    WHERE path IS NOT NULL
)
SELECT record_id, path AS content_path, action, if(action IN ('kept', 'fetched'), pin, NULL) AS sha256,
    octet_length(CASE action WHEN 'kept' THEN stored WHEN 'fetched' THEN download END) AS byte_size
FROM decided
"""
