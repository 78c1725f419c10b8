WITH winners AS (${winning_changes})
SELECT id, winners.paper_id, winners.chunk_id, winners.text, winners.title, winners.summary, winners.year,
       commit_version, winners.text IS DISTINCT FROM held.text AS embedded,
       CASE WHEN embedded THEN answer ELSE held.embedding END AS embedding
FROM winners
LEFT JOIN indexed_chunks held USING (id)
LEFT JOIN (SELECT id AS asked_id, text AS asked, embedding AS answer FROM hosted_vectors)
ON asked_id = id AND asked = winners.text
WHERE change_type <> 'delete'
UNION ALL
SELECT id, paper_id, chunk_id, text, title, summary, year, NULL, false, embedding
FROM indexed_chunks ANTI JOIN winners USING (id)
