SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, monthname(d) AS month_name, day(d)::INT AS day
FROM (
    SELECT date AS d FROM daily_prices
    UNION SELECT transaction_date FROM kept_orders
    UNION SELECT month FROM clean_house_aum
)
