WITH vectors AS (
    SELECT * FROM (
        SELECT query_id, filter_year, query_vector::DOUBLE[] AS vector FROM questions
        UNION ALL BY NAME
        SELECT id, year, embedding::DOUBLE[] AS vector FROM indexed_chunks
    )
    WHERE len(vector) = 64 AND len(list_filter(vector, lambda x: isfinite(x))) = 64
      AND len(list_filter(vector, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.query_id, c.id, list_cosine_similarity(q.vector, c.vector) AS score
    FROM (FROM vectors WHERE query_id IS NOT NULL) q, (FROM vectors WHERE id IS NOT NULL) c
    WHERE q.filter_year IS NULL OR q.filter_year = c.year::VARCHAR
)
${ranked_scores}
