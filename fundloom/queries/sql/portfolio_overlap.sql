WITH weights AS (
    SELECT amfi_code, stock_name, sum(exact(holding_percent)) AS weight FROM clean_holdings GROUP BY ALL
)
SELECT a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS shared_stocks,
       sum(least(a.weight, b.weight))::DOUBLE AS overlap_percent
FROM weights a JOIN weights b ON a.stock_name = b.stock_name AND a.amfi_code < b.amfi_code
GROUP BY ALL
HAVING sum(least(a.weight, b.weight)) >= 50
