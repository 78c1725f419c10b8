WITH scores AS (FROM (${newest_ratings}) WHERE name = 'escalation_quality')
SELECT value AS judge_score, (row_number() OVER (PARTITION BY value ORDER BY request_time DESC, trace_id))::INT AS rank,
       trace_id, request_time, inputs,
       if(outputs IS NULL, NULL, coalesce(list_aggregate(list_transform(outputs, lambda part: part.text), 'string_agg', ''), '')) AS answer
FROM traces
JOIN (FROM scores WHERE source_type = 'LLM_JUDGE') USING (trace_id)
ANTI JOIN (FROM scores WHERE source_type = 'HUMAN') USING (trace_id)
WHERE experiment_name = 'judge_review'
QUALIFY rank <= 20
