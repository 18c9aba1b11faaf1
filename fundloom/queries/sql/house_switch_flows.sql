WITH nets AS (
    SELECT investor_id, date_trunc('month', transaction_date)::DATE AS month, amfi_code, fund_house,
           sum(if(transaction_type = 'Redemption', -1, 1) * exact(amount))::DOUBLE AS net
    FROM kept_orders LEFT JOIN clean_fund_master USING (amfi_code)
    GROUP BY ALL
), sides AS (
    SELECT *, sum(abs(net)) OVER (PARTITION BY investor_id, month, sign(net)) AS side FROM nets
)
SELECT month, s.fund_house AS from_house, t.fund_house AS to_house,
       sum(least(s.side, t.side) * (-s.net / s.side) * (t.net / t.side)) AS switched_amount,
       count(DISTINCT investor_id) AS investor_count
FROM sides s JOIN sides t USING (investor_id, month)
WHERE s.net < 0 AND t.net > 0
GROUP BY ALL
