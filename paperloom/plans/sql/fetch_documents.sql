WITH stored_papers AS (FROM papers)
SELECT paper_id, pdf_url, coalesce(status = 200 AND content IS NOT NULL, false) AS stored, status AS last_status
FROM (${papers_in_range}) ANTI JOIN papers USING (paper_id)
LEFT JOIN (FROM downloads WHERE attempt = 1) USING (pdf_url)
