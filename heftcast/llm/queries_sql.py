"""DuckDB reference SQL for the corpus queries that can be expressed exactly in SQL."""

NEAREST_EMBEDDINGS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.value * c.value)::BIGINT AS score
    FROM components q JOIN components c USING (axis)
    WHERE q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM products
QUALIFY rank <= 10
"""
