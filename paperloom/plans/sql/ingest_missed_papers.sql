WITH missed AS (
    SELECT * FROM (
        SELECT * FROM (${listings})
        QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY listed_at DESC, entry_id DESC) = 1
    ) ANTI JOIN papers USING (paper_id)
    WHERE list_contains(categories, 'cs.AI') AND published < (SELECT max(processed) FROM papers)
), successes AS (
    SELECT pdf_url, min(attempt) AS first_success FROM downloads
    WHERE status = 200 AND content IS NOT NULL AND attempt BETWEEN 1 AND 3 GROUP BY 1
)
SELECT paper_id, published, first_success IS NOT NULL AS stored, coalesce(first_success, 3) AS attempts, status AS last_status
FROM missed LEFT JOIN successes USING (pdf_url)
LEFT JOIN downloads ON downloads.pdf_url = missed.pdf_url AND attempt = coalesce(first_success, 3)
