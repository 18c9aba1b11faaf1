SELECT transaction_id, o.amfi_code, transaction_date, amount, if(count(p.nav) > 0, 'priced', 'waiting') AS status,
       min(p.date) AS nav_date, arg_min(p.nav, p.date) AS nav
FROM kept_orders o
LEFT JOIN observed_prices p ON p.amfi_code = o.amfi_code AND p.date BETWEEN transaction_date AND transaction_date + 7
GROUP BY transaction_id, o.amfi_code, transaction_date, amount
