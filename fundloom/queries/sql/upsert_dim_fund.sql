WITH merged AS (
    SELECT coalesce(s.amfi_code, u.scheme_code) AS amfi_code,
           coalesce(tidy(u.scheme_label), s.scheme_label) AS scheme_label,
           coalesce(tidy(u.scheme_name), s.scheme_name) AS scheme_name,
           coalesce(tidy(u.fund_house), s.fund_house) AS fund_house,
           coalesce(tidy(u.scheme_type), s.scheme_type) AS scheme_type,
           coalesce(tidy(u.scheme_category), s.scheme_category) AS category,
           CASE WHEN category ILIKE '%equity%' THEN 'Very High'
                WHEN category ILIKE '%debt%' THEN 'Low to Moderate'
                ELSE 'Not Available' END AS risk_grade,
           coalesce(tidy(u.isin_growth), s.isin_growth) AS isin_growth,
           coalesce(tidy(u.isin_div_reinvestment), s.isin_div_reinvestment) AS isin_div_reinvestment
    FROM load_dim_fund s FULL JOIN extract_fund_master u ON u.scheme_code = s.amfi_code
)
SELECT * RENAME (category AS scheme_category),
       CASE WHEN amfi_code NOT IN (SELECT amfi_code FROM load_dim_fund) THEN 'inserted'
            WHEN amfi_code IN (SELECT amfi_code FROM (FROM merged EXCEPT FROM load_dim_fund)) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM merged
