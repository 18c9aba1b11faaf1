WITH returns AS (
    SELECT amfi_code, scheme_category, return_percent AS y,
           median(return_percent) OVER (PARTITION BY scheme_category, month) AS x
    FROM monthly_fund_returns JOIN clean_fund_master USING (amfi_code)
    WHERE return_percent IS NOT NULL AND scheme_category IS NOT NULL
), fits AS (
    SELECT amfi_code, scheme_category, count(*) AS month_count,
           if(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y) / var_pop(x), NULL) AS slope,
           avg(y) - slope * avg(x) AS intercept, slope * covar_pop(x, y) / var_pop(y) AS explained
    FROM returns
    GROUP BY amfi_code, scheme_category
)
SELECT amfi_code, scheme_category, month_count, round(slope, 6) AS beta, round(intercept, 6) AS alpha_percent,
       round(explained, 6) AS r_squared
FROM fits
WHERE month_count >= 12
