-- Reads scored, which the enclosing statement defines.
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id))::INT AS rank,
       * EXCLUDE (query_id)
FROM scored
