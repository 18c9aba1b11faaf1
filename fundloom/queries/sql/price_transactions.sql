SELECT transaction_id, investor_id, amfi_code, transaction_type, transaction_date, amount, nav_date, nav,
       thousandths / 1000 AS units
FROM priced_orders
