SELECT scheme_name, year(date)::INT AS year, month(date)::INT AS month,
       ((2 * sum(scaled(nav)) + 1000000 * count(*)) // (2000000 * count(*))) / 100 AS avg_monthly_nav
FROM daily_prices JOIN clean_fund_master USING (amfi_code)
GROUP BY ALL
