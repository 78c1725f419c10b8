SELECT author, count(*) AS papers, min(published) AS first_published, max(published) AS last_published,
       first(paper_id ORDER BY published DESC, paper_id) FILTER (published IS NOT NULL) AS latest_paper_id
FROM (SELECT paper_id, published, unnest(list_distinct(authors)) AS author FROM (${current_papers}))
WHERE author IS NOT NULL
GROUP BY 1
