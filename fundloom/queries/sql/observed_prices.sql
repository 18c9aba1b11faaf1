SELECT DISTINCT ON (scheme_code, date) scheme_code AS amfi_code, date, nav, row_no
FROM readable_history
WHERE scheme_code IS NOT NULL AND date IS NOT NULL AND nav > 0
ORDER BY row_no
