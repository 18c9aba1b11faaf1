SELECT * EXCLUDE (faults),
       if(transaction_type = 'Redemption', 0, exact(amount)) AS bought,
       if(transaction_type = 'Redemption', exact(amount), 0) AS sold,
       date_trunc('month', transaction_date)::DATE AS month
FROM judged_orders
WHERE row_no IN (SELECT min(row_no) FROM judged_orders WHERE faults = '' GROUP BY transaction_id)
