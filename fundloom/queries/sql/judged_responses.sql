SELECT *,
       CASE WHEN coalesce(http_status, 400) >= 400 THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM if(endpoint = 'nav', 'OBJECT', 'ARRAY') THEN 'malformed'
            WHEN endpoint = 'scheme_list' THEN NULL
            WHEN json_type(document, '$.meta') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
            WHEN json_type(document, '$.data') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
            WHEN scheme_code IS NULL THEN 'no_code'
            WHEN coalesce(json_array_length(document, '$.data'), 0) = 0 THEN 'empty'
       END AS problem
FROM (SELECT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS document FROM api_responses)
WHERE endpoint IN ('nav', 'scheme_list')
