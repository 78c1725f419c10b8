SELECT * FROM chunk_changes WHERE change_type IN ('insert', 'update_postimage', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY commit_version DESC, change_type = 'delete', text DESC, title DESC NULLS LAST,
             year DESC NULLS LAST, summary DESC NULLS LAST, paper_id DESC, chunk_id DESC NULLS LAST
) = 1
