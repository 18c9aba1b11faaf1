WITH RECURSIVE ids AS MATERIALIZED (
    SELECT DISTINCT scheme_code, isin
    FROM (SELECT scheme_code, unnest([tidy(isin_growth), tidy(isin_div_reinvestment)]) AS isin FROM fund_master)
    WHERE scheme_code IS NOT NULL AND regexp_full_match(isin, '[A-Z0-9]{12}')
), reached AS (
    SELECT scheme_code AS amfi_code, scheme_code AS other FROM fund_master WHERE scheme_code IS NOT NULL
    UNION
    SELECT amfi_code, b.scheme_code FROM reached JOIN ids a ON a.scheme_code = other JOIN ids b USING (isin)
)
SELECT amfi_code, min(other) AS lineage_code, count(*) AS lineage_size FROM reached GROUP BY amfi_code
