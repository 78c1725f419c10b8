SELECT request_id,
       CASE WHEN if(seq IS NULL, messages[-1].role, role) = 'assistant' THEN 'done'
            WHEN type = 'function_call' THEN 'tool' ELSE 'model' END AS action,
       if(action = 'tool', last_item.call_id, NULL) AS call_id, if(action = 'tool', name, NULL) AS tool_name
FROM (SELECT DISTINCT request_id, messages FROM agent_requests)
LEFT JOIN (SELECT * FROM (${output_items}) QUALIFY seq = max(seq) OVER (PARTITION BY request_id)) last_item USING (request_id)
