WITH chunks AS (SELECT c.*, papers.paper_id IS NULL AS orphan FROM (${text_chunks}) c LEFT JOIN papers ON c.paper_id = papers.paper_id)
SELECT processed, documents, count(id) AS chunks, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (orphan) AS orphan_chunks, count(*) FILTER (text = '') AS empty_chunks,
       coalesce(sum(length(text)), 0)::BIGINT AS characters
FROM (SELECT processed, count(*) AS documents FROM parsed_docs GROUP BY 1) LEFT JOIN chunks USING (processed)
GROUP BY 1, 2
