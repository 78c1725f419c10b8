SELECT paper_id, title, authors, summary, pdf_url, published, content
FROM (${papers_in_range}) ANTI JOIN stored_papers USING (paper_id) JOIN downloads USING (pdf_url)
WHERE attempt = 1 AND status = 200 AND content IS NOT NULL
