SELECT DISTINCT ON (scheme_code) *
FROM judged_responses
WHERE endpoint = 'nav' AND problem IS NULL
ORDER BY fetched_at DESC, response_id DESC
