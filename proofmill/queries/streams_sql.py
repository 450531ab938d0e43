"""DuckDB SQL for the expected streaming results after all input has been processed."""

from proofmill.queries.claims_sql import MATERIAL_LOCATORS

STREAM_CLAIM_INTAKE = f"""
SELECT claim_id, count(kind) AS material_count, count(*) FILTER (NOT locator_valid) AS refused_count,
    count(*) FILTER (locator_valid AND NOT available) AS absent_count,
    count(*) FILTER (available AND kind = 'photo') AS photo_count,
    count(*) FILTER (available AND kind = 'document') AS document_count,
    if(bool_and(available) AND count(DISTINCT kind) = 2, 'complete', 'incomplete') AS intake_state
FROM claims LEFT JOIN ({MATERIAL_LOCATORS}) USING (claim_id) GROUP BY claim_id
"""

STREAM_EVIDENCE_CONFLICTS = """
SELECT case_id, claim_key, count(*) AS distinct_values,
    string_agg(claim_value, ', ' ORDER BY claim_value) AS claim_values
FROM (SELECT DISTINCT case_id, claim_key, claim_value FROM evidence_links)
WHERE '' NOT IN (case_id, claim_key, claim_value) GROUP BY ALL HAVING count(*) > 1
"""

STREAM_RESPONSE_LEDGER = """
SELECT task, subject_id, file_id, input_sha256, response_id, finished_at, count(*) OVER request AS calls,
    count(*) OVER request - count(raw_response) OVER request AS failed_calls, raw_response IS NOT NULL AS answered
FROM (SELECT DISTINCT * FROM model_responses)
WINDOW request AS (PARTITION BY task, subject_id, file_id, input_sha256)
QUALIFY row_number() OVER (request ORDER BY finished_at DESC, response_id DESC) = 1
"""
