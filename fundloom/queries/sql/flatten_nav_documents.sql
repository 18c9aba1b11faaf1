SELECT scheme_code, item_no, scheme_label, scheme_name, fund_house, scheme_type, scheme_category, date, nav
FROM document_items JOIN extract_fund_master USING (scheme_code)
WHERE response_id IN (SELECT response_id FROM current_documents)
