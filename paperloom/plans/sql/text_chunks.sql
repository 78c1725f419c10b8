SELECT split_part(replace(path, '.pdf', ''), '/', -1) AS paper_id, element_id AS chunk_id,
       ${cleaned_content} AS text, paper_id || '_' || chunk_id AS id, processed
FROM (${document_elements})
WHERE type = 'text'
