SELECT trace_id, experiment_name, request_time, client_request_id, tags['model_version'] AS model_version,
       metadata['session'] AS session_id
FROM traces WHERE tags['git_sha'] = '7c1e9ab'
