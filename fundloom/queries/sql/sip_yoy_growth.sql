WITH years AS (
    SELECT year(month) AS year, sum(scaled(sip_contribution_crore)) AS total FROM clean_monthly_sip GROUP BY ALL
)
SELECT y.year::VARCHAR AS year, y.total / 1e8 AS total_sip_crore, p.total / 1e8 AS previous_year_sip,
       sign(y.total - p.total) * ((20000 * abs(y.total - p.total) + p.total) // (2 * p.total)) / 100
           AS yoy_growth_percent
FROM years y ASOF LEFT JOIN years p ON y.year > p.year
