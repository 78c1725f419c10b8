WITH waiting AS (SELECT * FROM (${tool_call_results}) WHERE NOT answered),
questions AS (SELECT DISTINCT argument AS query_id, argument AS query_text, NULL::VARCHAR AS filter_year FROM waiting),
found AS (SELECT query_id AS argument, list(id ORDER BY rank) AS ids FROM (${keyword_search}) GROUP BY 1),
titles AS (SELECT paper_id AS argument, [coalesce(title, '')] AS title FROM (${current_papers}))
SELECT request_id, seq, call_id, tool_name,
       CASE WHEN coalesce(tool_name, '') NOT IN ('search_chunks', 'lookup_paper') THEN 'unknown_tool'
            WHEN argument IS NULL THEN 'bad_arguments' ELSE 'ok' END AS status,
       if(status = 'ok', coalesce(if(tool_name = 'search_chunks', ids, title), []), NULL) AS result
FROM waiting LEFT JOIN found USING (argument) LEFT JOIN titles USING (argument)
