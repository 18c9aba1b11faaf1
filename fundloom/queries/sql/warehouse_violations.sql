SELECT 'fact_nav' AS table_name, amfi_code || strftime(date, '|%Y%m%d') AS row_key,
       'unknown_fund' AS rule_name, amfi_code
FROM daily_prices ANTI JOIN clean_fund_master USING (amfi_code)
UNION ALL
SELECT 'fact_transactions', transaction_id, 'unknown_fund', amfi_code
FROM kept_orders ANTI JOIN clean_fund_master USING (amfi_code)
UNION ALL
SELECT 'fact_performance', amfi_code::VARCHAR, 'unknown_fund', amfi_code
FROM clean_scheme_performance ANTI JOIN clean_fund_master USING (amfi_code)
UNION ALL
SELECT 'fact_performance', amfi_code::VARCHAR, 'expense_ratio_range', amfi_code
FROM clean_scheme_performance
WHERE expense_ratio < 0.1 OR expense_ratio > 2.5
