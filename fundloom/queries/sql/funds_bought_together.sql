WITH buyers AS (
    SELECT investor_id, amfi_code, count(*) OVER (PARTITION BY amfi_code) AS n
    FROM (SELECT DISTINCT investor_id, amfi_code FROM kept_orders WHERE transaction_type <> 'Redemption')
)
SELECT a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS common_buyers, a.n AS buyers_a, b.n AS buyers_b,
       count(*) * (SELECT count(DISTINCT investor_id) FROM buyers) / (a.n * b.n) AS lift
FROM buyers a JOIN buyers b ON a.investor_id = b.investor_id AND a.amfi_code < b.amfi_code
GROUP BY a.amfi_code, b.amfi_code, a.n, b.n
HAVING count(*) >= 5
