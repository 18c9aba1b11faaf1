SELECT scheme_code, as_read(h.scheme_name) AS scheme_name, as_read(h.stock_name) AS stock_name,
       as_read(h.sector) AS sector, as_read(h.holding_percent) AS holding_percent
FROM fund_holdings h
