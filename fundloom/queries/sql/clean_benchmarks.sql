SELECT DISTINCT ON (amfi_code, benchmark) * EXCLUDE (row_no)
FROM (
    SELECT scheme_code AS amfi_code, tidy(b.scheme_name) AS scheme_name, tidy(b.benchmark) AS benchmark,
           number(b.benchmark_return_1y_percent) AS benchmark_return_1y_percent,
           number(b.benchmark_return_3y_percent) AS benchmark_return_3y_percent, row_no
    FROM fund_benchmarks b
)
WHERE amfi_code IS NOT NULL AND benchmark IS NOT NULL
ORDER BY row_no
