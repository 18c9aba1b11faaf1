SELECT investor_id, nav_date AS date, (sold - bought)::DOUBLE AS flow FROM priced_orders WHERE nav IS NOT NULL
UNION ALL
SELECT investor_id, valuation_date, market_value FROM investor_positions WHERE market_value > 0
