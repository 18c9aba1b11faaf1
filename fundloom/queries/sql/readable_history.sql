SELECT row_no, load_date, scheme_code, iso_date(h.date) AS date, number(h.nav) AS nav,
       as_read(h.scheme_name) AS scheme_name, as_read(h.fund_house) AS fund_house,
       as_read(h.scheme_type) AS scheme_type, as_read(h.scheme_category) AS scheme_category
FROM nav_history h
