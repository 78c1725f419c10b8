WITH items AS (SELECT *, list_distinct(regexp_extract_all(content, '[0-9]{4}\.[0-9]+v[0-9]+')) AS ids FROM (${output_items})),
answers AS (FROM items WHERE type = 'message' QUALIFY seq = max(seq) OVER (PARTITION BY request_id))
SELECT request_id, paper_id,
       EXISTS (FROM items WHERE items.request_id = cited.request_id AND type = 'function_call_output'
                            AND items.seq < cited.seq AND list_contains(ids, paper_id)) AS grounded,
       paper_id IN (SELECT paper_id FROM papers) AS known
FROM (SELECT request_id, seq, unnest(ids) AS paper_id FROM answers) cited
