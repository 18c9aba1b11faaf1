WITH funds AS (
    SELECT scheme_code, list({'date': date, 'nav': nav} ORDER BY date, row_no) AS prices, max(date) AS last_date
    FROM readable_history
    WHERE date IS NOT NULL AND scheme_code IN (SELECT scheme_code FROM fund_master)
    GROUP BY scheme_code
    HAVING count(*) > 1
), spans AS (
    SELECT scheme_code, prices[-1].nav AS latest_nav, prices[1].nav AS first_nav,
           [list_filter(prices, lambda p: p.date >= last_date - INTERVAL 1 YEAR),
            list_filter(prices, lambda p: p.date >= last_date - INTERVAL 3 YEAR), prices] AS spans
    FROM funds
)
SELECT scheme_code, latest_nav, first_nav, percents[1] AS one_year_return_percent,
       percents[2] AS three_year_return_percent, percents[3] AS total_return_percent
FROM (
    SELECT *, list_transform(spans, lambda s:
        if(len(s) > 1, round_even((latest_nav - s[1].nav) / nullif(s[1].nav, 0) * 100 * 100, 0) / 100, NULL)
    ) AS percents
    FROM spans
)
