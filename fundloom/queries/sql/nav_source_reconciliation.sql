WITH fetched AS (
    SELECT scheme_code AS amfi_code, date, first(nav ORDER BY item_no) AS fetched
    FROM flatten_nav_documents
    WHERE date IS NOT NULL AND nav > 0
    GROUP BY ALL
)
SELECT scheme_code AS amfi_code, count(*) FILTER (fetched = nav) AS equal_days,
       count(*) FILTER (fetched <> nav) AS differing_days, count(fetched) FILTER (nav IS NULL) AS document_only_days,
       count(nav) FILTER (fetched IS NULL) AS history_only_days,
       min(date) FILTER (fetched <> nav) AS first_differing_date,
       nullif(max(abs(exact(fetched) - exact(nav))), 0)::DOUBLE AS max_difference
FROM current_documents
LEFT JOIN (FROM fetched FULL JOIN observed_prices USING (amfi_code, date)) days ON days.amfi_code = scheme_code
GROUP BY scheme_code
