WITH synced AS (${synced_chunks})
FROM (WITH indexed_chunks AS (FROM synced) FROM (${hybrid_search}))
