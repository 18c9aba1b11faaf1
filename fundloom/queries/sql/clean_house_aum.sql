SELECT DISTINCT *
FROM (
    SELECT tidy(a.fund_house) AS fund_house, number(a.aum_crore) AS aum_crore, iso_month(a.month) AS month
    FROM house_aum a
)
WHERE fund_house IS NOT NULL AND month IS NOT NULL AND aum_crore > 0
