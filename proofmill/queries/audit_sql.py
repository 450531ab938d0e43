"""DuckDB SQL reference implementations of the panel score queries, using direct self-joins on scores."""

_MEAN_SCORE = "round(avg(score), 10)::DECIMAL(18, 10)"

STAGE_SCORES = """
WITH listed AS (
    SELECT project_id, unnest(suppliers) AS supplier, generate_subscripts(suppliers, 1) AS place FROM audit_projects
)
SELECT project_id, expert_id, supplier_id, expert_name, supplier.supplier_name, supplier.aliases, score
FROM expert_scores JOIN listed USING (project_id)
WHERE supplier.supplier_id = supplier_id AND score BETWEEN 0 AND 100
QUALIFY place = min(place) OVER (PARTITION BY project_id, supplier_id)
"""

SCORE_DEVIATION = f"""
WITH staged AS ({STAGE_SCORES}), compared AS (
    SELECT own.project_id, own.expert_id, own.supplier_id, expert_score, {_MEAN_SCORE} AS peer_mean
    FROM (SELECT * RENAME (score AS expert_score) FROM staged) own JOIN staged peer USING (project_id, supplier_id)
    WHERE own.expert_id <> peer.expert_id GROUP BY ALL
)
SELECT project_id, expert_id, supplier_id, expert_score, round(peer_mean, 4)::DOUBLE AS peer_average,
    round(expert_score::DECIMAL(18, 10) - peer_mean, 4)::DOUBLE AS score_delta,
    score_delta >= score_bias_threshold AS reaches_threshold
FROM compared JOIN audit_projects USING (project_id)
"""

AWARD_IMPACT = f"""
WITH staged AS ({STAGE_SCORES}), overall AS (
    SELECT project_id, supplier_id, {_MEAN_SCORE} AS mean FROM staged GROUP BY project_id, supplier_id
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY mean DESC, supplier_id) = 1
), reduced AS (
    SELECT project_id, left_out, supplier_id, {_MEAN_SCORE} AS mean
    FROM staged JOIN (SELECT DISTINCT project_id, expert_id AS left_out FROM staged) USING (project_id)
    WHERE expert_id <> left_out GROUP BY project_id, left_out, supplier_id
    QUALIFY row_number() OVER (PARTITION BY project_id, left_out ORDER BY mean DESC, supplier_id) = 1
)
SELECT project_id, left_out AS expert_id, overall.supplier_id AS computed_winner,
    round(overall.mean, 4)::DOUBLE AS winner_average, reduced.supplier_id AS winner_without_expert,
    round(reduced.mean, 4)::DOUBLE AS average_without_expert,
    overall.supplier_id <> reduced.supplier_id AS award_changed
FROM overall JOIN reduced USING (project_id)
"""

DIFF_EXPECTED_WINNERS = f"""
WITH best AS (
    SELECT project_id, supplier_id FROM expert_scores WHERE score BETWEEN 0 AND 100 GROUP BY project_id, supplier_id
    QUALIFY rank() OVER (PARTITION BY project_id ORDER BY {_MEAN_SCORE} DESC) = 1
), actual AS (SELECT project_id, list(supplier_id ORDER BY supplier_id) AS ids FROM best GROUP BY project_id)
SELECT project_id,
    CASE WHEN original_winner_supplier_id IS NULL THEN 'unexpected' WHEN ids IS NULL THEN 'missing'
        WHEN len(ids) > 1 THEN 'duplicate' ELSE 'different' END AS difference,
    original_winner_supplier_id AS expected_supplier_id, coalesce(ids, []) AS actual_supplier_ids
FROM audit_projects FULL JOIN actual USING (project_id) WHERE ids IS DISTINCT FROM [original_winner_supplier_id]
"""
