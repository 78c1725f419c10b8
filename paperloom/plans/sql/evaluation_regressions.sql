WITH examples AS (
    SELECT trace_id, metadata['run_id'] AS run_id, inputs AS question, min(request_time) OVER (PARTITION BY run_id) AS started
    FROM traces WHERE run_id IS NOT NULL
), rates AS (
    SELECT run_id, started, question, name AS scorer, avg(value) AS pass_rate
    FROM examples JOIN (${newest_ratings}) USING (trace_id)
    WHERE question IS NOT NULL AND source_type = 'LLM_JUDGE' AND name IN ('polite_tone', 'hook_in_post')
    GROUP BY ALL
)
SELECT run_id, question, scorer, pass_rate, lag(run_id) OVER runs AS previous_run_id, lag(pass_rate) OVER runs AS previous_rate
FROM rates WINDOW runs AS (PARTITION BY question, scorer ORDER BY started, run_id)
QUALIFY pass_rate < previous_rate
