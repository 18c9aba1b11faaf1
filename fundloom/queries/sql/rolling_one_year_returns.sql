SELECT p.amfi_code, p.date, p.nav, min(y.date) AS base_date,
       if(count(*) > 1, (p.nav - arg_min(y.nav, y.date)) / arg_min(y.nav, y.date) * 100, NULL) AS return_percent,
       max(y.nav) AS year_high, min(y.nav) AS year_low, avg(y.nav) AS year_avg_nav
FROM (FROM observed_prices QUALIFY date - INTERVAL 1 YEAR >= min(date) OVER (PARTITION BY amfi_code)) p
JOIN observed_prices y ON y.amfi_code = p.amfi_code AND y.date BETWEEN p.date - INTERVAL 1 YEAR AND p.date
GROUP BY p.amfi_code, p.date, p.nav
