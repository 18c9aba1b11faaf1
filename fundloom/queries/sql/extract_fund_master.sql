SELECT scheme_code, scheme_label, document ->> '$.meta.fund_house' AS fund_house,
       document ->> '$.meta.scheme_type' AS scheme_type, document ->> '$.meta.scheme_category' AS scheme_category,
       document ->> '$.meta.scheme_name' AS scheme_name, document ->> '$.meta.isin_growth' AS isin_growth,
       document ->> '$.meta.isin_div_reinvestment' AS isin_div_reinvestment
FROM current_documents
