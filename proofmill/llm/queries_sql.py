"""DuckDB equivalents of the queries that can be expressed in SQL. They read from views named after the tables."""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS scaled
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.scaled, c.scaled)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

SUBSTRING_DEDUP = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc, position, word, CASE WHEN count(*) OVER ahead = 35 THEN md5(string_agg(word, ' ') OVER ahead) END AS key
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs)
    WINDOW ahead AS (PARTITION BY doc ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), marked AS (
    SELECT doc, position, word,
        bool_or(repeated) OVER (PARTITION BY doc ORDER BY position ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM (SELECT *, count(key) OVER (PARTITION BY key) > 1 AS repeated FROM windows)
)
SELECT any_value(doc_id) AS doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc, doc_id FROM docs) LEFT JOIN marked USING (doc)
GROUP BY doc
"""
