WITH months AS (
    SELECT amfi_code, date_trunc('month', date)::DATE AS month, first(nav ORDER BY date) AS open_nav,
           max(nav) AS high_nav, min(nav) AS low_nav, last(nav ORDER BY date) AS close_nav, count(*) AS price_count
    FROM observed_prices
    GROUP BY ALL
)
SELECT m.*, (m.close_nav - p.close_nav) / p.close_nav * 100 AS return_percent
FROM months m LEFT JOIN months p ON p.amfi_code = m.amfi_code AND p.month = m.month - INTERVAL 1 MONTH
