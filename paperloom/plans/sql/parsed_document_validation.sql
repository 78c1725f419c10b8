SELECT path, processed,
       CASE WHEN parsed_content IS NULL THEN 'missing'
            WHEN tree IS NULL THEN 'malformed'
            WHEN coalesce(len(elements), 0) = 0 THEN 'no_elements'
            WHEN len(list_filter(elements, lambda element: (element ->> 'type') = 'text')) = 0 THEN 'no_text' END AS reason
FROM (${document_trees})
WHERE reason IS NOT NULL
