WITH candidates AS (
    SELECT query_id, id, text, rank AS fused_rank,
           list_distinct(regexp_extract_all(lower(coalesce(query_text, '')), '[\p{L}\p{N}]+')) AS asked,
           list_transform([text, title, summary], lambda field:
               len(list_intersect(asked, regexp_extract_all(lower(coalesce(field, '')), '[\p{L}\p{N}]+')))) AS covered,
           5 * covered[1] + 3 * covered[2] + 2 * covered[3] AS points
    FROM (${fused_ranking}) JOIN questions USING (query_id) JOIN indexed_chunks USING (id)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY points DESC, fused_rank))::INT AS rank,
       id, text, points / (10 * greatest(len(asked), 1)) AS score
FROM candidates
QUALIFY rank <= 5
