WITH stored AS (SELECT processed, paper_id, count(*) AS n FROM papers GROUP BY ALL),
parsed AS (SELECT processed, split_part(replace(path, '.pdf', ''), '/', -1) AS paper_id, count(*) AS n FROM parsed_docs GROUP BY ALL)
SELECT processed, paper_id, coalesce(stored.n, 0) AS paper_rows, coalesce(parsed.n, 0) AS parsed_rows,
       CASE WHEN parsed_rows = 0 THEN 'not_parsed' WHEN paper_rows = 0 THEN 'no_paper' ELSE 'repeated' END AS problem
FROM stored FULL JOIN parsed USING (processed, paper_id)
WHERE processed >= (SELECT min(processed) FROM parsed_docs) AND (paper_rows <> 1 OR parsed_rows <> 1)
