SELECT scheme_name, total_return_percent, 1 AS return_anomaly_flag
FROM load_fact_performance JOIN clean_fund_master USING (amfi_code)
WHERE total_return_percent NOT BETWEEN -100 AND 1000
