-- Reads corpus, which the enclosing statement defines.
SELECT id, length, term, count(*) AS frequency
FROM (
    SELECT id, len(terms) AS length, unnest(terms) AS term
    FROM (SELECT id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS terms FROM corpus)
)
GROUP BY ALL
