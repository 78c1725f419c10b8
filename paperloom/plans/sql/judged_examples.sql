-- What the learned judge corrects, without the corrected score.
SELECT trace_id, max(value) FILTER (source_type = 'LLM_JUDGE') AS judge_score,
       max(value) FILTER (source_type = 'HUMAN') AS human_score,
       request_time >= TIMESTAMPTZ '2026-02-06 00:00:00+00' AS held_out
FROM traces JOIN (${newest_ratings}) USING (trace_id)
WHERE experiment_name = 'judge_review' AND name = 'escalation_quality'
GROUP BY ALL HAVING judge_score IS NOT NULL
