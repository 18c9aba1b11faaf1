SELECT row_number() OVER (ORDER BY amfi_code, date) AS nav_id, amfi_code, strftime(date, '%Y%m%d')::INT AS date_key,
       nav, nav_filled_flag::INT AS nav_filled_flag
FROM daily_prices SEMI JOIN clean_fund_master USING (amfi_code)
