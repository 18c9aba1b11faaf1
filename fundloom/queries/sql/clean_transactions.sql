SELECT transaction_id, investor_id, amfi_code, transaction_type, transaction_date, amount, kyc_status, state
FROM kept_orders
