SELECT DISTINCT ON (scheme_code) scheme_code, scheme_name, net_asset_value, date,
       count(*) OVER (PARTITION BY scheme_code) AS records_seen
FROM parse_nav_feed
WHERE scheme_code IS NOT NULL AND date IS NOT NULL AND net_asset_value > 0
ORDER BY date DESC, row_no DESC
