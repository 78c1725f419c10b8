-- Each parsed document with its tree, if that is a JSON object, and its elements, if they are a list.
SELECT *,
       CASE WHEN json_type(tree, '$.document.elements') = 'ARRAY'
            THEN json_extract(tree, '$.document.elements[*]') END AS elements
FROM (SELECT *, CASE WHEN try(json_type(parsed_content)) = 'OBJECT' THEN parsed_content END AS tree FROM parsed_docs)
