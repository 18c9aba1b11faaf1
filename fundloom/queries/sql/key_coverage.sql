SELECT scheme_code, coalesce(m.n, 0) AS master_rows, coalesce(h.n, 0) AS nav_rows,
       CASE WHEN h.n IS NULL THEN 'missing_in_nav' WHEN m.n IS NULL THEN 'extra_in_nav' ELSE 'matched' END AS status,
       h.n IS NULL AS fails_check
FROM (SELECT scheme_code, count(*) AS n FROM fund_master GROUP BY ALL) m
FULL JOIN (SELECT scheme_code, count(*) AS n FROM nav_history GROUP BY ALL) h USING (scheme_code)
WHERE scheme_code IS NOT NULL
