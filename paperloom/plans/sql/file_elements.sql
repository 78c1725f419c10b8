-- Reads files, which the enclosing statement defines.
SELECT * EXCLUDE (block, content), block AS content,
       CASE block[1] WHEN '#' THEN 'title' WHEN '|' THEN 'table' ELSE 'text' END AS type
FROM (
    SELECT * EXCLUDE (blocks), unnest(blocks) AS block, (generate_subscripts(blocks, 1) - 1)::INT AS element_id
    FROM (
        SELECT *, list_filter(regexp_split_to_array(replace(try(decode(content)), e'\r\n', e'\n'), '\n{2,}'),
                              lambda block: block <> '') AS blocks
        FROM files
    )
)
