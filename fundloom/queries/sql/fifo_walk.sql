WITH RECURSIVE sales AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY investor_id, amfi_code ORDER BY step) AS sale_no
    FROM account_steps
    WHERE is_sale
), walk AS (
    SELECT *, 0::HUGEINT AS used_from, least(thousandths, bought_to) AS used_to FROM sales WHERE sale_no = 1
    UNION ALL
    SELECT s.*, w.used_to, least(w.used_to + s.thousandths, s.bought_to)
    FROM walk w JOIN sales s USING (investor_id, amfi_code)
    WHERE s.sale_no = w.sale_no + 1
)
SELECT * FROM walk
