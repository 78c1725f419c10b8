-- Reads stored_papers, which the enclosing statement defines.
SELECT * FROM (
    SELECT * FROM (${listings})
    WHERE listed_at < TIMESTAMPTZ '2026-03-02 05:01:00+00'
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY listed_at DESC, entry_id DESC) = 1
)
WHERE list_contains(categories, 'cs.AI')
  AND published BETWEEN (SELECT coalesce(max(processed), 202602270500) FROM stored_papers) AND 202603020500
