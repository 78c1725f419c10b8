WITH rated AS (
    SELECT * FROM (${rating_pairs}) JOIN traces USING (trace_id) WHERE experiment_name = 'judge_review' AND name = 'escalation_quality'
)
SELECT judge_score, count(human_value) AS pairs,
       [count(*) FILTER (human_value = 1), count(*) FILTER (human_value = 2), count(*) FILTER (human_value = 3),
        count(*) FILTER (human_value = 4), count(*) FILTER (human_value = 5)] AS human_counts,
       coalesce(avg(human_value), judge_score) AS aligned_score
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS judge_score) LEFT JOIN rated ON judge_value = judge_score
GROUP BY 1
