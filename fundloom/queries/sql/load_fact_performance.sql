SELECT row_number() OVER (ORDER BY first_row) AS performance_id,
       p.* REPLACE (return_anomaly_flag::INT AS return_anomaly_flag,
                    expense_ratio_anomaly_flag::INT AS expense_ratio_anomaly_flag)
FROM clean_scheme_performance p
JOIN (SELECT scheme_code AS amfi_code, min(row_no) AS first_row FROM scheme_performance GROUP BY ALL) USING (amfi_code)
SEMI JOIN clean_fund_master USING (amfi_code)
WHERE expense_ratio IS NULL OR NOT p.expense_ratio_anomaly_flag
