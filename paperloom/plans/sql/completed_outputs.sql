WITH responses AS (
    SELECT request_id, list(seq ORDER BY seq) AS seqs, list(coalesce(type, '') ORDER BY seq) AS types,
           list(coalesce(content, '') ORDER BY seq) AS texts
    FROM (${output_items}) GROUP BY 1
)
SELECT request_id, coalesce(seqs, []) AS output_seqs, coalesce(types, []) AS output_types, coalesce(texts, []) AS output_texts,
       custom_inputs.session_id, custom_inputs.request_id AS client_request_id
FROM (SELECT DISTINCT request_id, custom_inputs FROM agent_requests) LEFT JOIN responses USING (request_id)
