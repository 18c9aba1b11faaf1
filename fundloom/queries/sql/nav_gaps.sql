SELECT a.amfi_code, a.date + 1 AS gap_start, b.date - 1 AS gap_end, (b.date - a.date - 1)::INT AS gap_days,
       a.nav AS nav_before, b.nav AS nav_after
FROM observed_prices a ASOF JOIN observed_prices b ON a.amfi_code = b.amfi_code AND a.date < b.date
WHERE gap_days > 7
