WITH lengths AS (${chunk_lengths}),
buckets(bucket, lower_bound, upper_bound) AS (
    VALUES ('0-100', 0, 100), ('100-200', 100, 200), ('200-300', 200, 300), ('300-500', 300, 500),
           ('500-1000', 500, 1000), ('1000+', 1000, NULL)
)
SELECT bucket, lower_bound, count(length) AS chunks,
       100 * count(length) / nullif((SELECT count(*) FROM lengths), 0) AS percent
FROM buckets LEFT JOIN lengths ON length >= lower_bound AND (length < upper_bound OR upper_bound IS NULL)
GROUP BY 1, 2
