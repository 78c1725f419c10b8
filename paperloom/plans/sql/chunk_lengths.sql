SELECT length(content) AS length FROM (${document_elements}) WHERE type = 'text'
