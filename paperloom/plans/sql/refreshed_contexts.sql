-- What a refresh does with each question about the last paper on a topic, without the answers.
WITH synced AS (${synced_chunks}),
old_texts AS (SELECT paper_id, list((id, text) ORDER BY id) AS texts FROM indexed_chunks GROUP BY 1),
new_texts AS (SELECT paper_id, list((id, text) ORDER BY id) AS texts FROM synced GROUP BY 1),
earlier AS (FROM (${latest_paper_contexts}) LEFT JOIN old_texts USING (paper_id)),
later AS (FROM (WITH indexed_chunks AS (FROM synced) FROM (${latest_paper_contexts})) LEFT JOIN new_texts USING (paper_id))
SELECT query_id,
       CASE WHEN (earlier.paper_id, earlier.context_ids, earlier.texts)
                 IS NOT DISTINCT FROM (later.paper_id, later.context_ids, later.texts) THEN 'kept'
            WHEN later.paper_id IS NULL THEN 'withdrawn' ELSE 'asked' END AS action,
       earlier.paper_id AS old_paper_id, later.paper_id, later.context_ids
FROM earlier JOIN later USING (query_id)
