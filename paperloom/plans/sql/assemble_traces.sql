SELECT totals.*, tags['git_sha'] AS git_sha, metadata['session'] AS session_id
FROM (
    SELECT trace_id, min(span.start_ts) AS start_ts, max(span.start_ts + to_milliseconds(duration_ms)) AS end_ts,
           count(*) AS span_count, count(*) FILTER (span_type = 'CHAIN') AS chain_spans,
           count(*) FILTER (span_type = 'LLM') AS llm_spans, count(*) FILTER (span_type = 'TOOL') AS tool_spans,
           count(*) FILTER (duration_ms IS NULL) AS open_spans, list(span_id ORDER BY span.start_ts, span_id) AS span_ids
    FROM (SELECT DISTINCT * FROM spans) span GROUP BY 1
) totals LEFT JOIN traces USING (trace_id)
