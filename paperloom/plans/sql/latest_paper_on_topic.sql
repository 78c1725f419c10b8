SELECT query_id, paper_id, title, published, best_rank, hits
FROM (SELECT query_id, paper_id, min(rank) AS best_rank, count(*) AS hits FROM (${hybrid_search}) JOIN indexed_chunks USING (id) GROUP BY 1, 2)
JOIN (${current_papers}) USING (paper_id)
WHERE published IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY published DESC, best_rank) = 1
