SELECT amfi_code, transaction_date, count(*) AS order_count, sum(bought)::DOUBLE AS inflow_amount,
       sum(sold)::DOUBLE AS outflow_amount
FROM kept_orders
WHERE load_date <= transaction_date + 7
GROUP BY ALL
