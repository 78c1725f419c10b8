WITH ratings AS (
    SELECT * FROM assessments
    WHERE source_type = 'HUMAN' AND if(name = 'escalation_quality', value BETWEEN 1 AND 5, value IN (0, 1))
    QUALIFY row_number() OVER (
        PARTITION BY trace_id, name, chunk_key, source_id ORDER BY created_at DESC, assessment_id DESC
    ) = 1
)
SELECT name, count(DISTINCT (trace_id, one.chunk_key)) AS items, count(*) AS pairs,
       avg((one.value = other.value)::INT) AS agreement
FROM ratings one JOIN ratings other USING (trace_id, name)
WHERE one.chunk_key IS NOT DISTINCT FROM other.chunk_key AND one.source_id < other.source_id
GROUP BY 1
