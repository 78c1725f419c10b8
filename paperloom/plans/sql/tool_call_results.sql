WITH items AS (${output_items}),
calls AS (
    SELECT *, try(json_extract(arguments, CASE name WHEN 'search_chunks' THEN '$.query' WHEN 'lookup_paper' THEN '$.paper_id' END)) AS given
    FROM items WHERE type = 'function_call'
)
SELECT calls.request_id, calls.seq, calls.call_id, calls.name AS tool_name,
       if(json_type(given) = 'VARCHAR', given ->> '$', NULL) AS argument,
       outputs.seq IS NOT NULL AS answered, if(answered, coalesce(outputs.content, ''), NULL) AS result
FROM calls LEFT JOIN (FROM items WHERE type = 'function_call_output') outputs
  ON outputs.request_id = calls.request_id AND outputs.call_id = calls.call_id AND outputs.seq > calls.seq
QUALIFY row_number() OVER (PARTITION BY calls.request_id, calls.seq ORDER BY outputs.seq) = 1
