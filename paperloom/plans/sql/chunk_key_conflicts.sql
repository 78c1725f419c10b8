SELECT id, count(*) AS chunks, count(DISTINCT text) AS texts, count(DISTINCT processed) AS batches,
       max(processed) AS last_processed
FROM (${text_chunks}) GROUP BY id HAVING count(*) > 1
