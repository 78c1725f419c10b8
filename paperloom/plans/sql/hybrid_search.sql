SELECT * FROM (${fused_ranking}) WHERE rank <= 5
