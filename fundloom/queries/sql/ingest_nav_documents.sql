SELECT scheme_code, scheme_label, scheme_name AS api_scheme_name, fund_house, scheme_type, scheme_category,
       records_fetched, date AS latest_date, nav AS latest_nav
FROM latest_nav_snapshot
JOIN (SELECT scheme_code, count(*) AS records_fetched FROM flatten_nav_documents GROUP BY ALL) USING (scheme_code)
