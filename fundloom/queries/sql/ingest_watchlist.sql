SELECT scheme_code, listed.scheme_label,
       CASE WHEN records_fetched > 0 THEN 'ingested' WHEN responses > 0 THEN 'failed' ELSE 'not_fetched' END AS status,
       coalesce(responses, 0) AS response_count, coalesce(records_fetched, 0) AS history_rows, latest_date, latest_nav
FROM (SELECT amfi_code AS scheme_code, scheme_label FROM clean_fund_master WHERE risk_grade = 'Very High') listed
LEFT JOIN (SELECT scheme_code, count(*) AS responses FROM api_responses WHERE endpoint = 'nav' GROUP BY ALL)
    USING (scheme_code)
LEFT JOIN ingest_nav_documents USING (scheme_code)
