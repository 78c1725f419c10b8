SELECT split_part(entry_id, '/abs/', -1) AS paper_id, title, list_transform(authors, lambda a: a.name) AS authors,
       summary, pdf_url, strftime(published AT TIME ZONE 'UTC', '%Y%m%d%H%M')::BIGINT AS published,
       categories, listed_at, entry_id
FROM feed_entries
