WITH latest AS (SELECT * FROM (${text_chunks}) QUALIFY processed = max(processed) OVER (PARTITION BY paper_id)),
wanted AS (SELECT id, max(text) AS new_text FROM latest GROUP BY id),
held AS (SELECT id, text AS old_text FROM indexed_chunks SEMI JOIN latest USING (paper_id))
SELECT id, CASE WHEN old_text IS NULL THEN 'insert' WHEN new_text IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       old_text, new_text
FROM held FULL JOIN wanted USING (id)
WHERE old_text IS DISTINCT FROM new_text
