SELECT amfi_code, count(peer_code) AS candidate_count, max(correlation) AS correlation
FROM clean_fund_master LEFT JOIN peer_correlations USING (amfi_code)
WHERE scheme_category IS NOT NULL AND fund_house IS NOT NULL
  AND amfi_code IN (SELECT amfi_code FROM monthly_fund_returns GROUP BY ALL HAVING count(return_percent) >= 12)
GROUP BY amfi_code
