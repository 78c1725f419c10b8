-- Step 2n - 1 is the model's n-th turn, and step 2n runs the call that it made.
WITH turns AS (
    SELECT request_id, seq, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS turn
    FROM (${output_items}) WHERE type IN ('function_call', 'message')
), steps AS (
    SELECT request_id, status = 'failed' AS failed, model_steps + tool_steps AS last_step,
           1 + coalesce(len(messages), 0) AS opening, unnest(range(model_steps + tool_steps + 1))::INT AS step
    FROM (${agent_tool_loop}) JOIN (SELECT DISTINCT request_id, messages FROM agent_requests) USING (request_id)
), typed AS (
    SELECT *, step // 2 AS turn, CASE WHEN step = 0 THEN 'CHAIN' WHEN step % 2 = 1 THEN 'LLM' ELSE 'TOOL' END AS span_type
    FROM steps
)
SELECT request_id, step, if(step > 0, 0, NULL) AS parent_step,
       CASE span_type WHEN 'CHAIN' THEN 'call_and_run_tools' WHEN 'LLM' THEN 'call_llm' ELSE 'execute_tool' END AS name,
       span_type, if(if(span_type = 'TOOL', NOT answered, failed AND step IN (0, last_step)), 'ERROR', 'OK') AS status,
       if(span_type = 'LLM', opening + step - 1, NULL)::INT AS messages_sent,
       if(span_type = 'TOOL', tool_name, NULL) AS tool_name
FROM typed LEFT JOIN turns USING (request_id, turn) LEFT JOIN (${tool_call_results}) USING (request_id, seq)
