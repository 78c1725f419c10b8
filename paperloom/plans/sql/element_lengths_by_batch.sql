SELECT processed, type, count(*) AS elements, count(*) / sum(count(*)) OVER (PARTITION BY processed) AS share,
       min(length) AS min_length, max(length) AS max_length, avg(length) AS mean_length,
       list(length ORDER BY length)[count(*) // 2 + 1] AS median_length
FROM (SELECT processed, type, length(content) AS length FROM (${document_elements}))
GROUP BY 1, 2
