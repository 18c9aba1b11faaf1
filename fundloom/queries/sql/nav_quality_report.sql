SELECT scheme_code, any_value(scheme_name ORDER BY row_no) AS scheme_name, count(nav) AS total_records,
       count(*) - count(nav) AS missing_nav, count(*) - count(date) AS missing_date,
       min(date) AS min_date, max(date) AS max_date
FROM readable_history
WHERE scheme_code IS NOT NULL
GROUP BY scheme_code
