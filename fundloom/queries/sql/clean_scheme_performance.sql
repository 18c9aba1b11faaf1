SELECT *,
       (total_return_percent < -100 OR total_return_percent > 1000) IS TRUE AS return_anomaly_flag,
       (expense_ratio >= 0.1 AND expense_ratio <= 2.5) IS NOT TRUE AS expense_ratio_anomaly_flag
FROM (
    SELECT DISTINCT ON (scheme_code) scheme_code AS amfi_code,
           number(p.latest_nav) AS latest_nav, number(p.first_nav) AS first_nav,
           number(p.one_year_return_percent) AS one_year_return_percent,
           number(p.three_year_return_percent) AS three_year_return_percent,
           number(p.total_return_percent) AS total_return_percent, number(p.expense_ratio) AS expense_ratio
    FROM scheme_performance p
    WHERE scheme_code IS NOT NULL
    ORDER BY row_no
)
