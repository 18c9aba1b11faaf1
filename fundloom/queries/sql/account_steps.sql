SELECT transaction_id, investor_id, amfi_code, transaction_date, sold > 0 AS is_sale, thousandths, scaled(nav) AS price,
       row_number() OVER account AS step, sum(if(sold > 0, 0, thousandths)) OVER account AS bought_to
FROM priced_orders
WHERE nav IS NOT NULL
WINDOW account AS (PARTITION BY investor_id, amfi_code ORDER BY transaction_date, sold > 0, transaction_id)
