SELECT scheme_name, fund_house, expense_ratio
FROM clean_scheme_performance JOIN clean_fund_master USING (amfi_code)
WHERE expense_ratio >= 0.1 AND expense_ratio < 1
