WITH folios AS (
    SELECT amfi_code, month, max(folio_count) AS folios FROM clean_folio_counts GROUP BY ALL
), shares AS (
    SELECT amfi_code, month, fund_house,
           max(aum_crore) / count(*) OVER (PARTITION BY fund_house, month) AS allocated_aum_crore
    FROM clean_fund_master JOIN clean_house_aum USING (fund_house)
    GROUP BY amfi_code, month, fund_house
)
SELECT s.*, f.folios AS folio_count, allocated_aum_crore * 10000000 / f.folios AS aum_per_folio,
       (f.folios - p.folios)::DOUBLE * 100 / p.folios AS folio_growth_percent
FROM shares s
LEFT JOIN folios f ON f.amfi_code = s.amfi_code AND f.month = s.month
LEFT JOIN folios p ON p.amfi_code = s.amfi_code AND p.month = s.month - INTERVAL 1 MONTH
