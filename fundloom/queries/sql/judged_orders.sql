SELECT *,
       concat_ws(',',
           if(transaction_id IS NULL, 'missing_id', NULL), if(investor_id IS NULL, 'missing_investor', NULL),
           if(amfi_code IS NULL, 'missing_code', NULL), if(transaction_type IS NULL, 'bad_type', NULL),
           if(transaction_date IS NULL, 'bad_date', NULL), if(amount > 0, NULL, 'bad_amount')) AS faults
FROM (
    SELECT tidy(t.transaction_id) AS transaction_id, tidy(t.investor_id) AS investor_id, scheme_code AS amfi_code,
           CASE WHEN upper(strip(t.transaction_type)) IN ('BUY', 'PURCHASE', 'LUMPSUM', 'LUMP SUM') THEN 'Lumpsum'
                WHEN upper(strip(t.transaction_type)) = 'SIP' THEN 'SIP'
                WHEN upper(strip(t.transaction_type)) IN ('SELL', 'REDEEM', 'REDEMPTION') THEN 'Redemption'
           END AS transaction_type,
           iso_date(t.transaction_date) AS transaction_date, number(t.amount) AS amount,
           if(strip(t.kyc_status) IN ('Verified', 'Rejected'), strip(t.kyc_status), 'Pending') AS kyc_status,
           tidy(t.state) AS state, row_no, load_date
    FROM fund_transactions t
)
