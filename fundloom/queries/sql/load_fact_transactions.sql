SELECT transaction_id, investor_id, amfi_code, transaction_type,
       strftime(transaction_date, '%Y%m%d')::INT AS transaction_date_key, amount, kyc_status, state
FROM kept_orders SEMI JOIN clean_fund_master USING (amfi_code)
