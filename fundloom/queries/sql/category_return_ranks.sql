SELECT amfi_code, scheme_category, one_year_return_percent, count(*) OVER peers AS peer_count,
       rank() OVER (peers ORDER BY one_year_return_percent DESC) AS category_rank,
       (1 + 4 * (category_rank - 1) // peer_count)::INT AS quartile,
       median(one_year_return_percent) OVER peers AS category_median_percent
FROM derive_scheme_performance JOIN clean_fund_master ON amfi_code = scheme_code
WHERE one_year_return_percent IS NOT NULL AND scheme_category IS NOT NULL
WINDOW peers AS (PARTITION BY scheme_category)
