WITH versions AS (
    SELECT 'papers' AS table_name, processed AS version FROM papers
    UNION ALL SELECT 'parsed_docs', processed FROM parsed_docs
    UNION ALL SELECT 'chunks', commit_version FROM chunk_changes
), newest AS (SELECT * FROM versions QUALIFY version = max(version) OVER (PARTITION BY table_name))
SELECT table_name, max(version)::VARCHAR AS version, count(version) AS version_rows
FROM (SELECT unnest(['papers', 'parsed_docs', 'chunks']) AS table_name) LEFT JOIN newest USING (table_name)
GROUP BY 1
