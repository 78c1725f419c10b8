SELECT column_name, value, count(*) AS row_count, count(DISTINCT paper_id) AS papers
FROM (UNPIVOT papers ON title, summary, pdf_url, volume_path INTO NAME column_name VALUE value)
GROUP BY 1, 2
