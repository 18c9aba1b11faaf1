WITH priced AS (
    SELECT scheme_code, max(date) - min(date) + 1 AS days, count(DISTINCT date) AS observed_days,
           max(date) AS last_date, first(nav ORDER BY date DESC, item_no) AS last_nav
    FROM flatten_nav_documents
    WHERE date IS NOT NULL AND nav > 0
    GROUP BY scheme_code
), dated AS (
    SELECT *, date >= max(date) OVER (PARTITION BY scheme_code) - INTERVAL 1 YEAR AS recent
    FROM flatten_nav_documents
    WHERE date IS NOT NULL
), returns AS (
    SELECT scheme_code, list_transform(
        [list(nav ORDER BY date, item_no) FILTER (recent), list(nav ORDER BY date, item_no)],
        lambda s: if(len(s) > 1, round_even((s[-1] - s[1]) / nullif(s[1], 0) * 100 * 100, 0) / 100, NULL)) AS percents
    FROM dated
    GROUP BY scheme_code
    HAVING count(*) > 1
)
SELECT scheme_code AS amfi_code, tidy(m.scheme_name) AS scheme_name,
       CASE WHEN scheme_category ILIKE '%equity%' THEN 'Very High'
            WHEN scheme_category ILIKE '%debt%' THEN 'Low to Moderate'
            ELSE 'Not Available' END AS risk_grade,
       coalesce(days, 0) AS nav_days, coalesce(days - observed_days, 0) AS filled_days, last_date, last_nav,
       percents[1] AS one_year_return_percent, percents[2] AS total_return_percent,
       if(percents IS NULL, NULL, (percents[2] NOT BETWEEN -100 AND 1000) IS TRUE)::INT AS return_anomaly_flag
FROM extract_fund_master m LEFT JOIN priced USING (scheme_code) LEFT JOIN returns USING (scheme_code)
