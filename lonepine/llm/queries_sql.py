"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5"""

HARD_NEGATIVE_TRIPLETS_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS same_label,
           list_inner_product(a.vector, c.vector)::BIGINT AS score
    FROM vectors a JOIN vectors c ON a.vec_id <> c.vec_id
    WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scores WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
           AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3"""
