SELECT scheme_name, one_year_return_percent
FROM load_fact_performance JOIN clean_fund_master USING (amfi_code)
QUALIFY row_number() OVER (ORDER BY one_year_return_percent DESC NULLS LAST, amfi_code) <= 5
