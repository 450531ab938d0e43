"""DuckDB SQL reference implementations of the claim material queries."""

from proofmill.queries.text_sql import blank

CLAIM_MATERIALS = """
WITH lists AS (
    SELECT *, json_extract(if(json_valid(materials_json), materials_json, NULL), '$[*]') AS elements FROM claims
), elements AS (
    SELECT claim_id, submitted_at, generate_subscripts(elements, 1) AS place, unnest(elements) AS element FROM lists
), members AS (
    SELECT *, if(json_type(element) = 'OBJECT', list_reverse(json_keys(element)), []) AS names,
        list_reverse(json_extract(element, '$.*')) AS items,
        items[list_position(names, 'file_order')] AS ordinal
    FROM elements
)
SELECT claim_id, (place - 1)::INTEGER AS material_index, submitted_at,
    items[list_position(names, 'file_id')] ->> '$' AS file_id,
    CASE WHEN json_type(ordinal) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(ordinal ->> '$', '[0-9]+')
        THEN try_cast(round((ordinal ->> '$')::DOUBLE) AS INTEGER) END AS file_order,
    items[list_position(names, 'role')] ->> '$' AS role,
    items[list_position(names, 'media_type')] ->> '$' AS media_type,
    items[list_position(names, 'bucket')] ->> '$' AS bucket,
    items[list_position(names, 'object_key')] ->> '$' AS object_key,
    items[list_position(names, 'annotation_key')] ->> '$' AS annotation_key
FROM members
"""

MATERIAL_LOCATORS = f"""
WITH typed AS (
    SELECT *, CASE WHEN role = 'damage_photo' AND media_type = 'image/jpeg' THEN 'photo'
            WHEN role = 'supporting_document' AND media_type = 'image/png' THEN 'document'
            ELSE 'unsupported' END AS kind,
        count(file_id) OVER (PARTITION BY claim_id, file_id) > 1 AS duplicate_file_id,
        count(file_order) OVER (PARTITION BY claim_id, file_order) > 1 AS duplicate_file_order
    FROM ({CLAIM_MATERIALS})
), located AS (
    SELECT *, coalesce(kind <> 'unsupported' AND NOT {blank('file_id')} AND file_order > 0 AND bucket = 'claim-files'
        AND NOT duplicate_file_id AND NOT duplicate_file_order
        AND object_key = printf('claims/%s/%ss/%s.%s', claim_id, kind, file_id, if(kind = 'photo', 'jpg', 'png')),
        false) AS locator_valid
    FROM typed
)
SELECT claim_id, material_index, file_id, kind, duplicate_file_id, duplicate_file_order, locator_valid,
    locator_valid AND content IS NOT NULL AS available, if(locator_valid, sha256(content), NULL) AS object_sha256
FROM located LEFT JOIN stored_objects USING (bucket, object_key)
"""
