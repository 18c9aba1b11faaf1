SELECT response_id, endpoint, scheme_code, fetched_at, http_status, problem
FROM judged_responses
WHERE problem IS NOT NULL
