SELECT response_id, http_status,
       CASE WHEN kind IN ('OBJECT', 'ARRAY') THEN lower(kind) WHEN kind IS NOT NULL THEN 'scalar' END AS json_kind,
       if(kind IS NULL, 'Invalid JSON response', NULL) AS error, if(kind IS NULL, body, NULL) AS raw_body
FROM (SELECT DISTINCT *, json_type(try_cast(body AS JSON)) AS kind FROM api_responses)
