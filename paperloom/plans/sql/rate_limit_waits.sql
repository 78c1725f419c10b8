WITH tries AS (
    SELECT *, max(start_ts) FILTER (status = 'RATE_LIMITED') OVER (PARTITION BY trace_id, parent_id, name, inputs) AS last_refusal
    FROM (SELECT DISTINCT * FROM spans)
), calls AS (
    SELECT trace_id, name, count(*) FILTER (status = 'RATE_LIMITED') AS refusals,
           min(start_ts) FILTER (status = 'RATE_LIMITED') AS first_refusal, max(last_refusal) AS gave_up,
           min(start_ts) FILTER (status = 'OK' AND start_ts >= last_refusal) AS through
    FROM tries WHERE last_refusal IS NOT NULL GROUP BY trace_id, parent_id, name, inputs
)
SELECT tags['model_version'] AS model_version, name, count(*) AS calls, sum(refusals)::BIGINT AS refusals,
       count(through) AS recovered,
       avg(epoch_us(coalesce(through, gave_up)) - epoch_us(first_refusal)) / 1000 AS mean_wait_ms
FROM calls LEFT JOIN traces USING (trace_id)
GROUP BY 1, 2
