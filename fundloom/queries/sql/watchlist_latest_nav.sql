SELECT scheme_code, scheme_key, date, nav, scheme_name, fund_house, scheme_type, scheme_category
FROM (SELECT DISTINCT ON (scheme_code) * FROM readable_history ORDER BY date DESC NULLS LAST, row_no)
JOIN (
    SELECT DISTINCT ON (scheme_code) scheme_code, scheme_label AS scheme_key
    FROM api_responses
    WHERE endpoint = 'nav'
    ORDER BY response_id DESC
) USING (scheme_code)
