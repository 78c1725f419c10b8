SELECT id, text, title, commit_version, embedded, embedding, embedded AND embedding IS NULL AS pending
FROM (${synced_chunks})
