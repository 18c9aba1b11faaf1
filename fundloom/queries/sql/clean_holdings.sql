SELECT DISTINCT *
FROM (
    SELECT scheme_code AS amfi_code, tidy(h.scheme_name) AS scheme_name, tidy(h.stock_name) AS stock_name,
           tidy(h.sector) AS sector, number(h.holding_percent) AS holding_percent
    FROM fund_holdings h
)
WHERE amfi_code IS NOT NULL AND stock_name IS NOT NULL AND sector IS NOT NULL AND holding_percent > 0
