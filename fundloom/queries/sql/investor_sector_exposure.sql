SELECT investor_id, sector, sum(market_value * coalesce(share_percent, 100) / 100) AS exposure_amount,
       100 * exposure_amount / sum(exposure_amount) OVER (PARTITION BY investor_id) AS exposure_percent,
       count(DISTINCT amfi_code) AS fund_count
FROM investor_positions LEFT JOIN sector_exposure USING (amfi_code)
WHERE market_value > 0
GROUP BY investor_id, sector
