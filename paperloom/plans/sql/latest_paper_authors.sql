SELECT author, count(*) AS papers, list(paper_id ORDER BY paper_id) AS paper_ids
FROM (SELECT paper_id, unnest(list_distinct(authors)) AS author FROM (${current_papers}) SEMI JOIN (${latest_papers}) USING (paper_id))
WHERE author IS NOT NULL
GROUP BY 1
