WITH stored_papers AS (FROM papers)
SELECT * EXCLUDE (content), 202603020500 AS processed, '202603020500/' || paper_id || '.pdf' AS file_path
FROM (${downloaded_papers})
