SELECT table_name, 'rows' AS check_name, 'INFO' AS severity, row_count AS finding_value FROM table_profile
UNION ALL SELECT table_name, 'columns', 'INFO', column_count FROM table_profile
UNION ALL SELECT table_name, 'no_rows', 'ANOMALY', 0 FROM table_profile WHERE row_count = 0
UNION ALL SELECT table_name, 'duplicate_rows', 'ANOMALY', duplicate_rows FROM table_profile WHERE duplicate_rows > 0
UNION ALL SELECT table_name, 'missing_values', 'NOTE', null_cells FROM table_profile WHERE null_cells > 0
UNION ALL SELECT 'fund_master', 'no_risk_column', 'NOTE', 0
UNION ALL SELECT 'fund_master', 'codes_without_prices', if(count(*) = 0, 'PASSED', 'FAILED'), count(*)
          FROM key_coverage WHERE fails_check
UNION ALL SELECT 'nav_history', 'extra_codes', 'NOTE', count(*)
          FROM key_coverage WHERE master_rows = 0 HAVING count(*) > 0
