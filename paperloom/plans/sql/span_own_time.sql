WITH timed AS (
    SELECT DISTINCT trace_id, span_id, parent_id, name, duration_ms, epoch_us(start_ts) AS began, began + duration_ms * 1000 AS ended
    FROM spans WHERE duration_ms >= 0
), clipped AS (
    SELECT parent.trace_id, parent.span_id, greatest(child.began, parent.began) AS low, least(child.ended, parent.ended) AS high
    FROM timed parent JOIN timed child
      ON child.trace_id = parent.trace_id AND child.parent_id = parent.span_id AND child.span_id <> parent.span_id
    WHERE high > low
), pieces AS (
    SELECT trace_id, span_id, greatest(high - greatest(low, max(high) OVER earlier), 0) AS piece FROM clipped
    WINDOW earlier AS (PARTITION BY trace_id, span_id ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), own AS (
    SELECT name, duration_ms, duration_ms - coalesce(sum(piece), 0) / 1000 AS own_ms
    FROM timed LEFT JOIN pieces USING (trace_id, span_id) GROUP BY trace_id, span_id, name, duration_ms
)
SELECT name, count(*) AS spans, sum(duration_ms)::BIGINT AS total_ms, sum(own.own_ms) AS own_ms,
       count(*) FILTER (own.own_ms > 2000) AS slow_spans
FROM own GROUP BY 1
