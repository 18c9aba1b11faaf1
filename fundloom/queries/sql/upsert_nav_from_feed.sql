SELECT amfi_code, date, coalesce(fed, p.nav) AS nav, p.nav AS previous_nav,
       CASE WHEN p.nav IS NULL THEN 'inserted' WHEN fed <> p.nav THEN 'updated' ELSE 'unchanged' END AS change_type
FROM observed_prices p
FULL JOIN (
    SELECT scheme_code AS amfi_code, date, last(net_asset_value ORDER BY row_no) AS fed
    FROM parse_nav_feed
    WHERE scheme_code IS NOT NULL AND date IS NOT NULL AND net_asset_value > 0
    GROUP BY ALL
) USING (amfi_code, date)
