WITH marked AS (
    SELECT *,
           transaction_date - lag(transaction_date) OVER (PARTITION BY investor_id ORDER BY transaction_date) AS pause
    FROM kept_orders
)
SELECT investor_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
       count(*) AS order_count, sum(bought)::DOUBLE AS purchase_amount, sum(sold)::DOUBLE AS redemption_amount
FROM (
    SELECT *, count(*) FILTER (pause > 3) OVER (PARTITION BY investor_id ORDER BY transaction_date) AS session_no
    FROM marked
)
GROUP BY investor_id, session_no
