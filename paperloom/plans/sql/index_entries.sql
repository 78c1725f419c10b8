-- The entries of a newly built index, without their vectors.
WITH paper_rows AS (${current_papers})
SELECT id, paper_id, text, title, year
FROM (${text_chunks}) LEFT JOIN (${paper_metadata}) USING (paper_id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY processed DESC, text DESC, paper_id DESC) = 1
