SELECT request_id, seq, type AS item_type, content AS answer FROM (${output_items})
QUALIFY seq = max(seq) OVER (PARTITION BY request_id)
