SELECT DISTINCT ON (scheme_code, date) scheme_code, date, nav, response_id
FROM document_items
WHERE date IS NOT NULL AND nav > 0
ORDER BY fetched_at DESC, response_id DESC, item_no
