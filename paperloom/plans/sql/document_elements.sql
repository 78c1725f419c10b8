SELECT path, processed, coalesce(element ->> 'id', '') AS element_id, element ->> 'type' AS type,
       coalesce(element ->> 'content', '') AS content
FROM (SELECT path, processed, unnest(elements) AS element FROM (${document_trees}))
