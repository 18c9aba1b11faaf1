WITH file_rows AS (
    SELECT 'fund_master' AS table_name, to_json(t) AS cells FROM fund_master t
    UNION ALL SELECT 'nav_history', to_json(t) FROM nav_history t
    UNION ALL SELECT 'house_aum', to_json(t) FROM house_aum t
    UNION ALL SELECT 'monthly_sip', to_json(t) FROM monthly_sip t
    UNION ALL SELECT 'category_inflows', to_json(t) FROM category_inflows t
    UNION ALL SELECT 'folio_counts', to_json(t) FROM folio_counts t
    UNION ALL SELECT 'scheme_performance', to_json(t) FROM scheme_performance t
    UNION ALL SELECT 'fund_transactions', to_json(t) FROM fund_transactions t
    UNION ALL SELECT 'fund_holdings', to_json(t) FROM fund_holdings t
    UNION ALL SELECT 'fund_benchmarks', to_json(t) FROM fund_benchmarks t
), numbered AS (
    SELECT table_name, row_number() OVER () AS row_id, cells::MAP(VARCHAR, VARCHAR) AS cells FROM file_rows
)
SELECT table_name, row_id, row_no, cell.key AS column_name, as_read(cell.value) AS column_value
FROM (SELECT table_name, row_id, cells['row_no']::BIGINT AS row_no, unnest(map_entries(cells)) AS cell FROM numbered)
WHERE column_name NOT IN ('row_no', 'load_date')
