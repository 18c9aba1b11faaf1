WITH weights AS (
    SELECT amfi_code, stock_name, sum(exact(holding_percent)) AS weight FROM clean_holdings GROUP BY ALL
)
SELECT amfi_code, scheme_name, fund_house, scheme_category, risk_grade, nav_date, nav, one_year_return_percent,
       three_year_return_percent, expense_ratio, folio_count, coalesce(stocks, []) AS top_holdings,
       coalesce(indices, []) AS benchmarks
FROM clean_fund_master
LEFT JOIN (SELECT amfi_code, max(date) AS nav_date, max_by(nav, date) AS nav FROM observed_prices GROUP BY ALL)
    USING (amfi_code)
LEFT JOIN (SELECT scheme_code AS amfi_code, * FROM derive_scheme_performance) USING (amfi_code)
LEFT JOIN (SELECT amfi_code, expense_ratio FROM load_fact_performance) USING (amfi_code)
LEFT JOIN (
    SELECT amfi_code, last(folio_count ORDER BY month, folio_count) AS folio_count FROM clean_folio_counts GROUP BY ALL
) USING (amfi_code)
LEFT JOIN (SELECT amfi_code, list(stock_name ORDER BY weight DESC, stock_name)[:5] AS stocks FROM weights GROUP BY ALL)
    USING (amfi_code)
LEFT JOIN (SELECT amfi_code, list(benchmark ORDER BY benchmark) AS indices FROM clean_benchmarks GROUP BY ALL)
    USING (amfi_code)
