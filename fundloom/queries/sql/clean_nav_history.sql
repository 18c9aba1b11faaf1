WITH days AS (
    SELECT d.*, tidy(h.scheme_label) AS label, tidy(h.scheme_name) AS name, tidy(h.fund_house) AS house,
           tidy(h.scheme_type) AS kind, tidy(h.scheme_category) AS category
    FROM daily_prices d
    LEFT JOIN observed_prices p USING (amfi_code, date)
    LEFT JOIN nav_history h USING (row_no)
)
SELECT amfi_code, date,
       coalesce(last(label IGNORE NULLS) OVER past, first(label IGNORE NULLS) OVER future) AS scheme_label,
       coalesce(last(name IGNORE NULLS) OVER past, first(name IGNORE NULLS) OVER future) AS scheme_name,
       coalesce(last(house IGNORE NULLS) OVER past, first(house IGNORE NULLS) OVER future) AS fund_house,
       coalesce(last(kind IGNORE NULLS) OVER past, first(kind IGNORE NULLS) OVER future) AS scheme_type,
       coalesce(last(category IGNORE NULLS) OVER past, first(category IGNORE NULLS) OVER future) AS scheme_category,
       nav, nav_filled_flag
FROM days
WINDOW past AS (PARTITION BY amfi_code ORDER BY date ROWS UNBOUNDED PRECEDING),
       future AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
