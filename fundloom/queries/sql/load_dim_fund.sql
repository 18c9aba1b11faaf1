SELECT amfi_code, scheme_label, scheme_name, fund_house, scheme_type, scheme_category, risk_grade, COLUMNS('^isin_')
FROM clean_fund_master
