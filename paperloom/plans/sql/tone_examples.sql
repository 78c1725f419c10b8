-- What the learned tone scorer scores, without the score.
SELECT trace_id, value AS label, request_time >= TIMESTAMPTZ '2026-02-06 00:00:00+00' AS held_out
FROM traces LEFT JOIN (FROM (${newest_ratings}) WHERE name = 'polite_tone' AND source_type = 'LLM_JUDGE') USING (trace_id)
WHERE ${joined_outputs} IS NOT NULL
