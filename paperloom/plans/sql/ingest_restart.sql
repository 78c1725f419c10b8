WITH stored_papers AS (FROM papers), added AS (${downloaded_papers})
SELECT table_name, processed, count(*) AS row_count
FROM (
    SELECT 'papers' AS table_name, processed FROM papers
    UNION ALL SELECT 'papers', 202603020500 FROM added
    UNION ALL SELECT 'parsed_docs', processed FROM parsed_docs
    UNION ALL SELECT 'parsed_docs', 202603020500 FROM added WHERE try(decode(content)) <> ''
    UNION ALL SELECT 'chunks', 202603020500 FROM (${daily_ingest})
)
GROUP BY ALL
