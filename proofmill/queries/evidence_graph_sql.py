"""DuckDB SQL for the claim file inventory and manifest checks."""

from proofmill.queries.claims_sql import CLAIM_MATERIALS
from proofmill.queries.text_sql import blank, count_violations_sql, repeated

_MATERIALS_CTE = f"""
WITH store AS (SELECT * FROM stored_objects WHERE bucket = 'claim-files'), materials AS (
    SELECT listed.*, file.content, annotation.content AS annotation
    FROM ({CLAIM_MATERIALS}) listed
    LEFT JOIN store file ON file.bucket = listed.bucket AND file.object_key = listed.object_key
    LEFT JOIN store annotation ON annotation.bucket = listed.bucket AND annotation.object_key = listed.annotation_key
)
"""

CLAIM_FILE_INVENTORY = f"""{_MATERIALS_CTE}
SELECT file_id, claim_id, if(media_type = 'image/jpeg', 'photo', 'document') AS kind, object_key,
    content IS NOT NULL AS file_exists, octet_length(content) AS file_size_bytes, sha256(content) AS sha256
FROM materials WHERE NOT {blank('file_id')}
QUALIFY count(*) OVER (PARTITION BY file_id) = 1 AND media_type IN ('image/jpeg', 'image/png')
"""

_MANIFEST_ERRORS = count_violations_sql(
    missing_field=f"materials WHERE {blank('file_id', 'role', 'media_type', 'bucket', 'object_key')}",
    unsupported_media="materials WHERE coalesce(media_type, '') NOT IN ('image/jpeg', 'image/png')",
    absolute_path="materials WHERE object_key LIKE '/%'",
    missing_file=f"materials WHERE NOT {blank('object_key')} AND object_key NOT LIKE '/%' AND content IS NULL",
    missing_annotation=f"""materials WHERE media_type = 'image/png'
        AND ({blank('annotation_key')} OR annotation IS NULL)""",
    duplicate_file_id=repeated(
        f"(FROM materials WHERE NOT {blank('file_id')})", "file_id"
    ),
)

CHECK_CLAIM_MANIFESTS = f"""{_MATERIALS_CTE}
SELECT check_name, 'error' AS severity, violations FROM ({_MANIFEST_ERRORS})
UNION ALL SELECT 'no_photos', 'warning', (count(*) = 0)::BIGINT FROM materials WHERE media_type = 'image/jpeg'
UNION ALL SELECT 'no_documents', 'warning', (count(*) = 0)::BIGINT FROM materials WHERE media_type = 'image/png'
"""
