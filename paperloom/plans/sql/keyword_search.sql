SELECT * FROM (${keyword_ranking}) WHERE rank <= 5
