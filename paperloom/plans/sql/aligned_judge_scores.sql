SELECT trace_id, judge_score, aligned_score
FROM (${newest_ratings}) JOIN (${judge_alignment}) ON judge_score = value
WHERE name = 'escalation_quality' AND source_type = 'LLM_JUDGE'
