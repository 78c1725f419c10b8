-- What each answered question was given, without the answer.
WITH contexts AS (
    SELECT query_id, list(id ORDER BY rank) AS ids, list(paper_id ORDER BY rank) AS cited
    FROM (${search_reranked}) JOIN indexed_chunks USING (id) GROUP BY 1
)
SELECT query_id, coalesce(ids, []) AS context_ids,
       coalesce(list_filter(cited, lambda paper, place: list_position(cited, paper) = place), []) AS paper_ids,
       CASE WHEN ids IS NULL THEN 'no_context' ELSE 'answered' END AS status
FROM questions LEFT JOIN contexts USING (query_id)
WHERE regexp_matches(query_text, '[^${white_space}]')
