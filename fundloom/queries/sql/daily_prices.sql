WITH calendar AS (
    SELECT amfi_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM observed_prices
    GROUP BY amfi_code
)
SELECT c.amfi_code, c.date, p.nav, p.date <> c.date AS nav_filled_flag
FROM calendar c ASOF JOIN observed_prices p ON p.amfi_code = c.amfi_code AND c.date >= p.date
