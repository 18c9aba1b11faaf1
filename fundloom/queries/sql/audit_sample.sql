SELECT transaction_id, state, kyc_status, amount, count(*) OVER stratum AS stratum_size,
       greatest(stratum_size / 25, 1) AS sample_weight
FROM kept_orders
WINDOW stratum AS (PARTITION BY state, kyc_status)
QUALIFY row_number() OVER (stratum ORDER BY sha256(transaction_id)) <= 25
