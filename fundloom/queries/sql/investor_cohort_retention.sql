SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(DISTINCT investor_id) AS active_investors, 100 * active_investors / cohort_size AS retention_percent,
       sum(bought)::DOUBLE AS purchase_amount
FROM kept_orders
JOIN (
    SELECT investor_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM kept_orders
    WHERE transaction_type <> 'Redemption'
    GROUP BY investor_id
) USING (investor_id)
WHERE transaction_type <> 'Redemption'
GROUP BY cohort_month, month, cohort_size
