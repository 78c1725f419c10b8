SELECT (row_number() OVER (ORDER BY published DESC, paper_id))::INT AS rank, paper_id, title, published
FROM (${current_papers}) WHERE published IS NOT NULL
QUALIFY rank <= 10
