SELECT p.amfi_code, p.date, p.nav, q.date AS previous_date, q.nav AS previous_nav,
       (p.nav - q.nav) / q.nav * 100 AS change_percent
FROM observed_prices p ASOF JOIN observed_prices q ON p.amfi_code = q.amfi_code AND p.date > q.date
WHERE 10 * abs(scaled(p.nav) - scaled(q.nav)) > scaled(q.nav)
