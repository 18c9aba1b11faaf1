WITH runs AS (
    SELECT amfi_code, scheme_name, fund_house, scheme_type, scheme_category, min(date) AS first, max(date) AS last
    FROM (
        SELECT *, date - (row_number() OVER (
            PARTITION BY amfi_code, scheme_name, fund_house, scheme_type, scheme_category ORDER BY date))::INT AS run
        FROM clean_nav_history
    )
    GROUP BY amfi_code, scheme_name, fund_house, scheme_type, scheme_category, run
)
SELECT amfi_code, (row_number() OVER (fund ORDER BY first))::INT AS version_no,
       scheme_name, fund_house, scheme_type, scheme_category, first AS valid_from,
       nullif(last, max(last) OVER fund) AS valid_to, last = max(last) OVER fund AS is_current
FROM runs
WINDOW fund AS (PARTITION BY amfi_code)
