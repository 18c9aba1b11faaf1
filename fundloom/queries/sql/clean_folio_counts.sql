SELECT DISTINCT *
FROM (
    SELECT scheme_code AS amfi_code, tidy(f.scheme_name) AS scheme_name, tidy(f.fund_house) AS fund_house,
           whole_number(f.folio_count) AS folio_count, iso_month(f.month) AS month
    FROM folio_counts f
)
WHERE amfi_code IS NOT NULL AND month IS NOT NULL AND folio_count > 0
