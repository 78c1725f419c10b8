WITH winners AS (${winning_changes}),
synced AS (
    SELECT id, text, year FROM winners WHERE change_type <> 'delete'
    UNION ALL
    SELECT id, text, year FROM indexed_chunks ANTI JOIN winners USING (id)
)
FROM (WITH indexed_chunks AS (FROM synced) FROM (${keyword_search}))
