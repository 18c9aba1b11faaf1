WITH returns AS (
    SELECT amfi_code, month, return_percent AS r, scheme_category, fund_house
    FROM monthly_fund_returns JOIN clean_fund_master USING (amfi_code)
    WHERE r IS NOT NULL
)
SELECT a.amfi_code, b.amfi_code AS peer_code, corr(a.r, b.r) AS correlation
FROM returns a JOIN returns b USING (scheme_category, month)
WHERE a.fund_house <> b.fund_house
GROUP BY ALL
HAVING count(*) >= 12 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
