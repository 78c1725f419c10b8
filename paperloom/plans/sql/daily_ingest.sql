WITH stored_papers AS (FROM papers),
paper_rows AS (${downloaded_papers}),
files AS (SELECT paper_id, content FROM paper_rows)
SELECT paper_id, element_id::VARCHAR AS chunk_id, ${cleaned_content} AS text, paper_id || '_' || element_id AS id,
       title, summary, authors, year, month, day
FROM (${file_elements}) JOIN (${paper_metadata}) USING (paper_id)
WHERE type = 'text'
