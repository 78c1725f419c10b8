SELECT * FROM papers QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY processed DESC, ingest_ts DESC) = 1
