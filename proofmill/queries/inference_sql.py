"""DuckDB SQL for aggregating OCR lines into documents."""

from proofmill.queries.text_sql import blank, trimmed

OCR_DOCUMENTS = f"""
WITH lines AS (
    SELECT bucket, object_key, line_no, if({blank('text')}, NULL, {trimmed('text')}) AS text,
        round(least(greatest(coalesce(confidence, 0), 0), 1)::DECIMAL(18, 12) * 10000) AS points,
        list_transform(range(len(corners) // 2), lambda corner: corners[2 * corner + 1]::DECIMAL(18, 9)) AS xs,
        list_transform(range(len(corners) // 2), lambda corner: corners[2 * corner + 2]::DECIMAL(18, 9)) AS ys
    FROM (SELECT DISTINCT * FROM ocr_lines)
)
SELECT bucket, object_key, if(count(text) > 0, 'success', 'unreadable') AS status,
    if(count(text) > 0, NULL, 'no_text_detected') AS failure_reason, count(text) AS line_count,
    coalesce(string_agg(text, chr(10) ORDER BY coalesce(round(list_min(ys), 2), 10 * line_no),
        coalesce(round(list_min(xs), 2), 0), line_no), '') AS full_text,
    coalesce(round(sum(points) FILTER (text IS NOT NULL) / count(text)) / 10000, 0) AS mean_confidence
FROM lines GROUP BY bucket, object_key
"""
