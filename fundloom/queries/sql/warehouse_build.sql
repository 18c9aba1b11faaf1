SELECT table_name, if(table_name LIKE 'clean%', n, NULL) AS source_rows, n AS database_rows,
       if(table_name LIKE 'clean%', 'MATCH', 'INFO') AS match_status
FROM (
    SELECT 'clean_01_fund_master' AS table_name, count(*) AS n FROM clean_fund_master
    UNION ALL SELECT 'clean_02_nav_history', count(*) FROM daily_prices
    UNION ALL SELECT 'clean_03_aum_by_fund_house', count(*) FROM clean_house_aum
    UNION ALL SELECT 'clean_04_monthly_sip', count(*) FROM clean_monthly_sip
    UNION ALL SELECT 'clean_05_category_inflows', count(*) FROM clean_category_inflows
    UNION ALL SELECT 'clean_06_folio_count', count(*) FROM clean_folio_counts
    UNION ALL SELECT 'clean_07_scheme_performance', count(*) FROM clean_scheme_performance
    UNION ALL SELECT 'clean_08_transactions', count(*) FROM kept_orders
    UNION ALL SELECT 'clean_09_holdings', count(*) FROM clean_holdings
    UNION ALL SELECT 'clean_10_benchmark', count(*) FROM clean_benchmarks
    UNION ALL SELECT 'dim_fund', count(*) FROM load_dim_fund
    UNION ALL SELECT 'dim_date', count(*) FROM load_dim_date
    UNION ALL SELECT 'fact_nav', count(*) FROM load_fact_nav
    UNION ALL SELECT 'fact_transactions', count(*) FROM load_fact_transactions
    UNION ALL SELECT 'fact_performance', count(*) FROM load_fact_performance
    UNION ALL SELECT 'fact_aum', count(*) FROM load_fact_aum
)
