WITH paper_rows AS (${current_papers})
SELECT id, metadata.* FROM indexed_chunks JOIN (${paper_metadata}) metadata USING (paper_id)
EXCEPT
SELECT id, paper_id, title, summary, authors, year, month, day FROM indexed_chunks
