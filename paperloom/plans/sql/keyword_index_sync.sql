WITH synced AS (
    WITH corpus AS (${index_sync})
    SELECT term, count(*) AS chunks, sum(frequency)::BIGINT AS occurrences FROM (${postings}) GROUP BY term
)
SELECT term, coalesce(held.chunks, 0) AS old_chunks, coalesce(synced.chunks, 0) AS new_chunks,
       coalesce(held.occurrences, 0) AS old_occurrences, coalesce(synced.occurrences, 0) AS new_occurrences
FROM (${keyword_index}) held FULL JOIN synced USING (term)
WHERE old_chunks <> new_chunks OR old_occurrences <> new_occurrences
