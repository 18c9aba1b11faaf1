SELECT CASE grouping(state, risk_grade) WHEN 0 THEN 'state_and_risk' WHEN 1 THEN 'state' WHEN 2 THEN 'risk'
            ELSE 'all' END AS group_level,
       state, risk_grade, count(*) AS order_count, sum(bought + sold)::DOUBLE AS total_amount,
       count(*) FILTER (kyc_status <> 'Verified') AS unverified_count,
       sum(if(kyc_status = 'Verified', 0, bought + sold))::DOUBLE AS unverified_amount,
       count(DISTINCT investor_id) FILTER (kyc_status <> 'Verified') AS unverified_investors
FROM kept_orders JOIN clean_fund_master USING (amfi_code)
GROUP BY CUBE (state, risk_grade)
HAVING count(*) > 0
