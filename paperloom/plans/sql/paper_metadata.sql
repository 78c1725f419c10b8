-- Reads paper_rows, which the enclosing statement defines.
SELECT paper_id, title, summary, coalesce(list_aggregate(authors, 'string_agg', ', '), '') AS authors,
       (published // 100000000)::INT AS year, (published // 1000000 % 100)::INT AS month,
       (published // 10000 % 100)::INT AS day
FROM paper_rows
