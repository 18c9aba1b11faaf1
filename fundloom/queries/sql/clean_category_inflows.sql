SELECT DISTINCT *
FROM (
    SELECT tidy(c.scheme_category) AS scheme_category, iso_month(c.month) AS month,
           number(c.gross_inflow_crore) AS gross_inflow_crore, number(c.gross_outflow_crore) AS gross_outflow_crore,
           number(c.net_inflow_crore) AS net_inflow_crore
    FROM category_inflows c
)
WHERE scheme_category IS NOT NULL AND month IS NOT NULL
