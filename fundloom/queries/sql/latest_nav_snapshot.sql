SELECT DISTINCT ON (scheme_code) * FROM flatten_nav_documents ORDER BY date DESC NULLS LAST, item_no
