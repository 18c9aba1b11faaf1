SELECT j.row_no, j.transaction_id, if(faults = '', 'duplicate', faults) AS reasons,
       if(faults = '', k.row_no, NULL) AS kept_row_no
FROM judged_orders j LEFT JOIN kept_orders k USING (transaction_id)
WHERE j.row_no IS DISTINCT FROM k.row_no
