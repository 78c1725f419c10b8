WITH requests AS (SELECT DISTINCT request_id, messages FROM agent_requests)
SELECT request_id, 0 AS position, 'message' AS type, 'system' AS role, 'You write posts about research.' AS content,
       NULL::VARCHAR AS call_id
FROM requests
UNION ALL
SELECT request_id, generate_subscripts(messages, 1)::INT, 'message', unnest(messages).role, unnest(messages).content, NULL FROM requests
UNION ALL
SELECT request_id, (coalesce(len(messages), 0) + row_number() OVER (PARTITION BY request_id ORDER BY seq))::INT,
       type, role, content, call_id
FROM (${output_items}) JOIN requests USING (request_id)
