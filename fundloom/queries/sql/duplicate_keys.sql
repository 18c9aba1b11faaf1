WITH keys AS (
    SELECT 'fund_master' AS table_name, row_no, scheme_code::VARCHAR AS key_value FROM fund_master
    UNION ALL SELECT 'scheme_performance', row_no, scheme_code::VARCHAR FROM scheme_performance
    UNION ALL SELECT 'nav_history', row_no, scheme_code || '|' || date FROM readable_history
    UNION ALL SELECT 'fund_transactions', row_no, tidy(transaction_id) FROM fund_transactions
    UNION ALL SELECT 'fund_benchmarks', row_no, scheme_code || '|' || tidy(benchmark) FROM fund_benchmarks
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT cells) AS version_count,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM keys JOIN file_rows_as_read USING (table_name, row_no)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
