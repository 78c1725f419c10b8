WITH ratings AS (${newest_ratings})
SELECT trace_id, name, judge.value AS judge_value, judge.created_at AS judged_at,
       human.value AS human_value, human.created_at AS reviewed_at
FROM ratings judge JOIN ratings human USING (trace_id, name)
WHERE judge.source_type = 'LLM_JUDGE' AND human.source_type = 'HUMAN'
