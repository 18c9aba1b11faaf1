SELECT entry.schemeCode AS scheme_code, entry.schemeName AS scheme_name,
       string_split(scheme_name, ' ')[1] AS fund_house,
       (scheme_name ILIKE '%direct%') IS TRUE AS is_direct_plan,
       (scheme_name ILIKE '%growth%') IS TRUE AS is_growth_plan
FROM (
    SELECT unnest(from_json(document, '[{"schemeCode": "BIGINT", "schemeName": "VARCHAR"}]')) AS entry
    FROM judged_responses
    WHERE endpoint = 'scheme_list' AND problem IS NULL
)
