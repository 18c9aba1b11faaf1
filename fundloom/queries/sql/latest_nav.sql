SELECT DISTINCT ON (amfi_code) scheme_name, nav, date AS full_date
FROM observed_prices JOIN clean_fund_master USING (amfi_code)
ORDER BY date DESC
