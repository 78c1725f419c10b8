WITH stored_papers AS (FROM papers)
SELECT paper_id, title, pdf_url, published, paper_id IN (SELECT paper_id FROM papers) AS stored FROM (${papers_in_range})
