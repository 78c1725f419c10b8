-- The values behind each run's intervals: its scores, and each question's difference from the run before.
WITH examples AS (
    SELECT trace_id, inputs, request_time, metadata['run_id'] AS run_id,
           unnest(['word_count_check', 'polite_tone', 'hook_in_post']) AS name
    FROM traces WHERE run_id IS NOT NULL
), scores AS (
    SELECT run_id, inputs, name AS scorer, if(name = 'word_count_check', passed::INT, value) AS score
    FROM examples JOIN (${word_count_check}) USING (trace_id)
    LEFT JOIN (FROM (${newest_ratings}) WHERE source_type = 'LLM_JUDGE') USING (trace_id, name)
), runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY min(request_time), run_id) AS previous_run_id FROM examples GROUP BY 1
), means AS (
    SELECT run_id, scorer, inputs, avg(score) AS mean FROM scores WHERE score IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT later.run_id, later.scorer, list(later.mean - earlier.mean) AS changes
    FROM means later JOIN runs USING (run_id)
    JOIN means earlier ON earlier.run_id = previous_run_id AND earlier.scorer = later.scorer AND earlier.inputs = later.inputs
    GROUP BY ALL
)
SELECT run_id, scorer, previous_run_id, coalesce(scores, []) AS scores, coalesce(changes, []) AS changes
FROM (SELECT run_id, scorer, list(score) FILTER (score IS NOT NULL) AS scores FROM scores GROUP BY ALL)
JOIN runs USING (run_id) LEFT JOIN changes USING (run_id, scorer)
