WITH corpus AS (FROM indexed_chunks),
held AS (${postings}),
asked AS (
    SELECT query_id, filter_year, unnest(list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+'))) AS term
    FROM questions
),
average AS (SELECT (SELECT sum(frequency) FROM held) / count(*) AS mean_length FROM corpus),
scored AS (
    SELECT query_id, id, sum(idf * frequency * 2.2 / (frequency + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM average, asked JOIN held USING (term) JOIN (${keyword_index}) USING (term) JOIN corpus USING (id)
    WHERE filter_year IS NULL OR filter_year = year::VARCHAR
    GROUP BY 1, 2
)
${ranked_scores}
