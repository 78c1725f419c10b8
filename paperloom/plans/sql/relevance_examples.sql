-- What the learned reranker scores, without the score.
SELECT trace_id, chunk_key, value AS label, request_time >= TIMESTAMPTZ '2026-02-06 00:00:00+00' AS held_out
FROM assessments JOIN traces USING (trace_id) JOIN indexed_chunks ON id = chunk_key
WHERE name = 'chunk_relevance' AND source_type = 'HUMAN' AND value IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY trace_id, chunk_key ORDER BY created_at DESC, assessment_id DESC) = 1
