-- Ten steps are five turns of the model. A request ends at its first message, or fails at the first missing turn.
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS turn
    FROM (${output_items}) WHERE type IN ('function_call', 'message')
), endings AS (
    SELECT request_id, min(turn) FILTER (type = 'message') AS message_turn, count(*) AS turns,
           arg_min(coalesce(content, ''), turn) FILTER (type = 'message') AS message
    FROM turns GROUP BY 1
), requests AS (
    SELECT request_id, message, if(messages[-1].role = 'assistant', 0, coalesce(message_turn, turns + 1, 1)) AS needed
    FROM (SELECT DISTINCT request_id, messages FROM agent_requests) LEFT JOIN endings USING (request_id)
)
SELECT request_id, least(needed, 5)::INT AS model_steps, least(greatest(needed - 1, 0), 5)::INT AS tool_steps,
       CASE WHEN needed > 5 THEN 'step_limit' WHEN needed = 0 OR message IS NOT NULL THEN 'answered' ELSE 'failed' END AS status,
       CASE WHEN needed > 5 THEN 'Max iterations reached. Stopping.' WHEN needed > 0 THEN message END AS answer
FROM requests
