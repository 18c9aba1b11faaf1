SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month, transaction_type,
       count(*) AS transaction_count, round(sum(bought + sold), 2)::DOUBLE AS total_amount
FROM kept_orders SEMI JOIN clean_fund_master USING (amfi_code)
GROUP BY ALL
