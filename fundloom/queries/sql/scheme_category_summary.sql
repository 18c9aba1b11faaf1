SELECT scheme_category, count(DISTINCT scheme_code) AS scheme_count, count(nav) AS nav_records,
       min(nav) AS min_nav, max(nav) AS max_nav, avg(nav) AS avg_nav
FROM readable_history
WHERE scheme_category IS NOT NULL
GROUP BY ALL
