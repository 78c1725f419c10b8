WITH corpus AS (FROM indexed_chunks)
SELECT term, count(*) AS chunks, sum(frequency)::BIGINT AS occurrences, max(frequency) AS max_frequency,
       ln(1 + ((SELECT count(*) FROM corpus) - count(*) + 0.5::DOUBLE) / (count(*) + 0.5::DOUBLE)) AS idf
FROM (${postings}) GROUP BY term
