SELECT investor_id, amfi_code, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month)::INT AS month_count, count(*) AS instalment_count, sum(bought)::DOUBLE AS total_amount,
       max(month) = (SELECT max(month) FROM kept_orders) AS is_running
FROM (
    SELECT *, month - to_months((dense_rank() OVER (PARTITION BY investor_id, amfi_code ORDER BY month))::INT) AS run
    FROM kept_orders
    WHERE transaction_type = 'SIP'
)
GROUP BY investor_id, amfi_code, run
