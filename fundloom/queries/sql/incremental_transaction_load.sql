WITH outcomes AS (
    SELECT year(load_date)::INT AS load_year, amount, faults = '' AS valid,
           valid AND row_number() OVER (PARTITION BY transaction_id, faults ORDER BY year(load_date), row_no) = 1
               AS kept
    FROM judged_orders
)
SELECT load_year, count(*) AS rows_read, count(*) FILTER (NOT valid) AS rejected_rows,
       count(*) FILTER (valid AND NOT kept) AS duplicate_rows, count(*) FILTER (kept) AS inserted_rows,
       sum(if(kept, exact(amount), 0))::DOUBLE AS inserted_amount,
       (sum(inserted_rows) OVER (ORDER BY load_year))::BIGINT AS table_rows
FROM outcomes
GROUP BY load_year
