SELECT trace_id, count(*) FILTER (duration_ms > 2000) AS slow_spans,
       count(inputs) - count(DISTINCT (name, inputs)) FILTER (inputs IS NOT NULL) AS redundant_calls,
       CASE WHEN slow_spans > 0 AND redundant_calls > 0 THEN 'needs_improvement'
            WHEN slow_spans > 0 OR redundant_calls > 0 THEN 'acceptable' ELSE 'optimal' END AS rating
FROM (SELECT DISTINCT * FROM spans) GROUP BY 1
