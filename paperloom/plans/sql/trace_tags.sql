SELECT request_id, CASE name WHEN 'session' THEN 'metadata' WHEN 'client_request_id' THEN 'field' ELSE 'tag' END AS kind, name, value
FROM (
    UNPIVOT (
        SELECT DISTINCT request_id, git_sha, endpoint_name AS model_serving_endpoint_name, model_version,
               custom_inputs.session_id AS session, custom_inputs.request_id AS client_request_id
        FROM agent_requests
    ) ON COLUMNS(* EXCLUDE request_id)
)
WHERE value <> ''
