WITH lengths AS (${chunk_lengths}),
box AS (
    SELECT quantile_cont(length, 0.25) AS q1, quantile_cont(length, 0.5) AS median, quantile_cont(length, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM lengths
)
SELECT q1, median, q3,
       min(length) FILTER (length BETWEEN low_fence AND high_fence) AS lower_whisker,
       max(length) FILTER (length BETWEEN low_fence AND high_fence) AS upper_whisker,
       count(*) FILTER (length < low_fence) AS low_outliers, count(*) FILTER (length > high_fence) AS high_outliers
FROM box LEFT JOIN lengths ON true
GROUP BY 1, 2, 3
