WITH examples AS (
    SELECT trace_id, metadata['run_id'] AS run_id, tags['git_sha'] AS git_sha,
           unnest(['word_count_check', 'polite_tone', 'hook_in_post']) AS name
    FROM traces WHERE run_id IS NOT NULL
), scores AS (
    SELECT run_id, git_sha, name AS scorer, if(name = 'word_count_check', passed::INT, value) AS score
    FROM examples JOIN (${word_count_check}) USING (trace_id)
    LEFT JOIN (FROM (${newest_ratings}) WHERE source_type = 'LLM_JUDGE') USING (trace_id, name)
)
SELECT run_id, git_sha, scorer, count(*) AS examples, count(score) AS scored, avg(score) AS mean_score FROM scores GROUP BY ALL
