WITH feedback AS (
    SELECT trace_id, list(assessment_id ORDER BY created_at, assessment_id) AS ids,
           list(name ORDER BY created_at, assessment_id) AS names,
           list(source_type ORDER BY created_at, assessment_id) AS sources
    FROM assessments GROUP BY 1
)
SELECT trace_id, request_time, inputs, if(outputs IS NULL, NULL, coalesce(${joined_outputs}, '')) AS answer,
       coalesce(ids, []) AS assessment_ids, coalesce(names, []) AS assessment_names, coalesce(sources, []) AS source_types
FROM traces LEFT JOIN feedback USING (trace_id)
WHERE experiment_name = 'judge_review'
