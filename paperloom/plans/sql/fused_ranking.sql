WITH by_vector AS (SELECT query_id, id, rank AS vector_rank FROM (${vector_ranking}) WHERE rank <= 50),
by_keyword AS (SELECT query_id, id, rank AS keyword_rank FROM (${keyword_ranking}) WHERE rank <= 50),
scored AS (
    SELECT query_id, id, coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0) AS score,
           vector_rank, keyword_rank
    FROM by_vector FULL JOIN by_keyword USING (query_id, id)
)
${ranked_scores}
