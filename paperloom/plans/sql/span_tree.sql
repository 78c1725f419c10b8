-- Walks down from the tops. A span that no top reaches hangs on a cycle.
WITH RECURSIVE links AS (SELECT DISTINCT trace_id, span_id, parent_id FROM spans),
reached AS (
    SELECT trace_id, span_id, span_id AS top_span_id, 0 AS depth, parent_id IS NULL AS rooted
    FROM links child ANTI JOIN links parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_id
    UNION ALL
    SELECT links.trace_id, links.span_id, top_span_id, depth + 1, rooted
    FROM reached JOIN links ON links.trace_id = reached.trace_id AND links.parent_id = reached.span_id
)
SELECT trace_id, span_id, top_span_id, depth, coalesce(rooted, false) AS rooted FROM links LEFT JOIN reached USING (trace_id, span_id)
