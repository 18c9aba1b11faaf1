SELECT * EXCLUDE (sale_cents, cost_cents), sale_cents / 100 AS sale_amount, cost_cents / 100 AS cost_amount,
       (sale_cents - cost_cents) / 100 AS realised_gain
FROM (
    SELECT investor_id, (year(transaction_date) - if(month(transaction_date) < 4, 1, 0))::INT AS financial_year,
           if(transaction_date > bought_on + INTERVAL 1 YEAR, 'long', 'short') AS term,
           (sum(taken * price) + 500000000) // 1000000000 AS sale_cents,
           (sum(taken * lot_price) + 500000000) // 1000000000 AS cost_cents
    FROM lots_sold
    GROUP BY ALL
)
