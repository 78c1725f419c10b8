WITH asked AS (SELECT question_id, array_to_string(regexp_extract_all(lower(question), '[\p{L}\p{N}]+'), ' ') AS said FROM table_questions),
stored AS (SELECT *, array_to_string(regexp_extract_all(lower(value), '[\p{L}\p{N}]+'), ' ') AS phrase FROM (${value_dictionary}))
SELECT question_id, column_name, value, papers
FROM asked JOIN stored ON phrase <> '' AND contains(' ' || said || ' ', ' ' || phrase || ' ')
