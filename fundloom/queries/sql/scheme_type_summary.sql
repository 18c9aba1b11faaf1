SELECT scheme_type, count(DISTINCT scheme_code) AS scheme_count, count(nav) AS nav_records, avg(nav) AS avg_nav
FROM readable_history
WHERE scheme_type IS NOT NULL
GROUP BY ALL
