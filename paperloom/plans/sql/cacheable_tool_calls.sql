SELECT inputs, count(*) AS calls, count(DISTINCT trace_id) AS traces, min(start_ts) AS first_call,
       list_sum(list(coalesce(duration_ms, 0) ORDER BY start_ts, span_id, trace_id)[2:])::BIGINT AS saved_ms
FROM (SELECT DISTINCT * FROM spans)
WHERE span_type = 'TOOL' AND status = 'OK' AND inputs IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
