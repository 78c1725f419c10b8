-- Counted in halves, so that the widened range of a constant column stays whole.
WITH lengths AS (${chunk_lengths}),
bounds AS (
    SELECT 2 * min(length) - (min(length) = max(length))::INT AS low, 2 * max(length) + (min(length) = max(length))::INT AS high
    FROM lengths HAVING count(*) > 0
),
counts AS (SELECT least(30 * (2 * length - low) // (high - low), 29) AS bin, count(*) AS n FROM lengths, bounds GROUP BY 1)
SELECT bin::INT AS bin, (low + bin * (high - low) / 30) / 2 AS lower_edge, (low + (bin + 1) * (high - low) / 30) / 2 AS upper_edge,
       coalesce(n, 0) AS chunks
FROM (SELECT *, unnest(range(30)) AS bin FROM bounds) LEFT JOIN counts USING (bin)
