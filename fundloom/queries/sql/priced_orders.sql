SELECT o.*, p.date AS nav_date, p.nav,
       (2000 * scaled(amount) + scaled(p.nav)) // (2 * scaled(p.nav)) AS thousandths
FROM kept_orders o ASOF LEFT JOIN observed_prices p ON o.amfi_code = p.amfi_code AND o.transaction_date <= p.date
