WITH old AS (
    SELECT scheme_code AS amfi_code, date, first(nav ORDER BY row_no) AS nav,
           max(date) OVER (PARTITION BY scheme_code) AS last_date
    FROM readable_history
    WHERE date IS NOT NULL AND readable_history.nav > 0 AND load_date <= (SELECT max(load_date) - 30 FROM nav_history)
    GROUP BY scheme_code, date
)
SELECT n.*, if(n.date <= o.last_date, o.nav, NULL) AS previous_nav,
       if(previous_nav IS NULL, 'added', 'revised') AS change_type
FROM daily_prices n ASOF LEFT JOIN old o ON n.amfi_code = o.amfi_code AND n.date >= o.date
WHERE previous_nav IS DISTINCT FROM n.nav OR n.nav_filled_flag <> (n.date > o.date)
