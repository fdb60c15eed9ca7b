"""Brute-force DuckDB SQL reference implementations of two corpus jobs."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS levels
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.levels, c.levels)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 20 = 0) q
    JOIN vectors c ON c.vec_id <> q.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""

REMOVE_BOILERPLATE_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM (
        SELECT row_no, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM numbered
    )
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 10 AS widespread
    FROM lines GROUP BY content
), cleaned AS (
    SELECT row_no, count(*) FILTER (widespread) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT widespread), '') AS text
    FROM lines JOIN spread USING (content) GROUP BY row_no
)
SELECT doc_id, cleaned.text, length(cleaned.text) AS n_chars, coalesce(n_removed, 0) AS n_removed
FROM numbered LEFT JOIN cleaned USING (row_no)
"""
