SELECT table_name, column_name
FROM information_schema.columns
WHERE column_name NOT IN ('row_no', 'load_date')
  AND table_name IN ('fund_master', 'nav_history', 'house_aum', 'monthly_sip', 'category_inflows', 'folio_counts',
                     'scheme_performance', 'fund_transactions', 'fund_holdings', 'fund_benchmarks')
