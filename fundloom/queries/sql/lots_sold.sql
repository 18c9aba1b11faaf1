SELECT w.transaction_id, investor_id, w.transaction_date, w.price, lot.transaction_date AS bought_on,
       lot.price AS lot_price,
       least(used_to, lot.bought_to) - greatest(used_from, lot.bought_to - lot.thousandths) AS taken
FROM fifo_walk w JOIN account_steps lot USING (investor_id, amfi_code)
WHERE NOT lot.is_sale AND taken > 0
