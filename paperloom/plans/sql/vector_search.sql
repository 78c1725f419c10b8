SELECT * FROM (${vector_ranking}) WHERE rank <= 5
