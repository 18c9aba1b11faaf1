SELECT transaction_id, investor_id, amfi_code, (used_to - used_from) / 1000 AS matched_units,
       (thousandths - used_to + used_from) / 1000 AS unmatched_units, coalesce(cost, 0) / 1e11 AS cost_amount,
       ((used_to - used_from) * price - coalesce(cost, 0)) / 1e11 AS realised_gain
FROM fifo_walk
LEFT JOIN (SELECT transaction_id, sum(taken * lot_price) AS cost FROM lots_sold GROUP BY ALL) USING (transaction_id)
