SELECT * FROM assessments WHERE if(name = 'escalation_quality', value BETWEEN 1 AND 5, value IN (0, 1))
QUALIFY row_number() OVER (PARTITION BY trace_id, name, source_type ORDER BY created_at DESC, assessment_id DESC) = 1
