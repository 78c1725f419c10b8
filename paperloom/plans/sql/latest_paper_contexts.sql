-- What each question about the last paper on a topic was given, without the answer.
WITH contexts AS (
    SELECT paper_id, list(id ORDER BY length(chunk_id) NULLS FIRST, chunk_id, id) AS ids FROM indexed_chunks GROUP BY 1
)
SELECT query_id, if(paper_id IS NULL, 'no_paper', 'answered') AS status, paper_id, title, published,
       coalesce(ids, []) AS context_ids
FROM questions LEFT JOIN (${latest_paper_on_topic}) USING (query_id) LEFT JOIN contexts USING (paper_id)
WHERE regexp_matches(query_text, '[^${white_space}]')
