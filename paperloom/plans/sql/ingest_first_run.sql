WITH stored_papers AS (FROM papers LIMIT 0),
files AS (${downloaded_papers}),
counts AS (SELECT paper_id, count(*) AS texts FROM (${file_elements}) WHERE type = 'text' GROUP BY 1)
SELECT paper_id, published, coalesce(try(decode(content)), '') <> '' AS parsed,
       coalesce(texts, 0) AS chunks, coalesce(texts, 0) AS indexed
FROM files LEFT JOIN counts USING (paper_id)
