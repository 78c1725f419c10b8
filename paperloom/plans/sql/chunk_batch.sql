WITH paper_rows AS (FROM papers)
SELECT paper_id, chunk_id, text, id, title, summary, authors, year, month, day
FROM (${text_chunks}) LEFT JOIN (${paper_metadata}) USING (paper_id)
WHERE processed = (SELECT max(processed) FROM parsed_docs)
