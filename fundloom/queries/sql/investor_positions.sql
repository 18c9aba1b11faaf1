SELECT investor_id, amfi_code, sum(bought)::DOUBLE AS invested_amount, sum(sold)::DOUBLE AS redeemed_amount,
       sum(if(sold > 0, -thousandths, thousandths)) / 1000 AS net_units, last.date AS valuation_date,
       greatest(net_units, 0) * last.nav AS market_value
FROM priced_orders o
JOIN (SELECT DISTINCT ON (amfi_code) * FROM observed_prices ORDER BY date DESC) last USING (amfi_code)
WHERE o.nav IS NOT NULL
GROUP BY investor_id, amfi_code, last.date, last.nav
