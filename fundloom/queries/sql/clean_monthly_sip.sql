SELECT DISTINCT *
FROM (
    SELECT iso_month(s.month) AS month, number(s.sip_contribution_crore) AS sip_contribution_crore,
           number(s.sip_accounts_lakh) AS sip_accounts_lakh
    FROM monthly_sip s
)
WHERE month IS NOT NULL AND sip_contribution_crore > 0 AND sip_accounts_lakh > 0
