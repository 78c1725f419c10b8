WITH pairs AS (${rating_pairs}),
judges AS (SELECT name, judge_value AS value, count(*) AS n FROM pairs GROUP BY ALL),
humans AS (SELECT name, human_value AS value, count(*) AS n FROM pairs GROUP BY ALL),
chance AS (SELECT name, sum(judges.n * coalesce(humans.n, 0)) AS matches FROM judges LEFT JOIN humans USING (name, value) GROUP BY 1)
SELECT name, pairs, agreement, bias, (agreement - matches / pairs ** 2) / nullif(1 - matches / pairs ** 2, 0) AS kappa
FROM (SELECT name, count(*) AS pairs, avg((judge_value = human_value)::INT) AS agreement, avg(judge_value - human_value) AS bias FROM pairs GROUP BY 1)
JOIN chance USING (name)
