SELECT trace_id, name, experiment_name, count(*) FILTER (source_type = 'LLM_JUDGE') AS judge_assessments,
       count(*) FILTER (source_type = 'HUMAN') AS human_assessments
FROM assessments JOIN traces USING (trace_id)
GROUP BY ALL HAVING judge_assessments > 0 AND human_assessments > 0
