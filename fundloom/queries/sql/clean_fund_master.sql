SELECT scheme_code AS amfi_code, tidy(m.scheme_label) AS scheme_label, tidy(m.fund_house) AS fund_house,
       tidy(m.scheme_type) AS scheme_type, tidy(m.scheme_category) AS scheme_category,
       tidy(m.scheme_name) AS scheme_name, tidy(m.isin_growth) AS isin_growth,
       tidy(m.isin_div_reinvestment) AS isin_div_reinvestment,
       CASE WHEN m.scheme_category ILIKE '%equity%' THEN 'Very High'
            WHEN m.scheme_category ILIKE '%debt%' THEN 'Low to Moderate'
            ELSE 'Not Available' END AS risk_grade
FROM fund_master m
WHERE row_no IN (SELECT min(row_no) FROM fund_master WHERE scheme_code IS NOT NULL GROUP BY scheme_code)
