SELECT column_name, column_value, count(*) AS row_count
FROM (UNPIVOT fund_master ON fund_house, scheme_type, scheme_category INTO NAME column_name VALUE column_value)
WHERE as_read(column_value) IS NOT NULL
GROUP BY ALL
