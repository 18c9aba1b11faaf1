SELECT 'fund_master' AS extract_name, count(*) AS row_count FROM parse_scheme_list
UNION ALL SELECT 'fund_houses', count(DISTINCT fund_house) FROM parse_scheme_list
UNION ALL SELECT 'amfi_latest_nav', count(*) FROM parse_nav_feed
UNION ALL SELECT 'nav_history', count(*) FROM flatten_nav_documents
UNION ALL SELECT 'scheme_type_summary', count(DISTINCT scheme_type) FROM flatten_nav_documents
UNION ALL SELECT unnest(['selected_schemes', 'latest_nav', 'nav_quality_report']), count(*) FROM current_documents
UNION ALL SELECT unnest(['fund_categories', 'scheme_category_summary']), count(DISTINCT scheme_category)
          FROM flatten_nav_documents
