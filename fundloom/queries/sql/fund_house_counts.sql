SELECT fund_house, count(*) AS scheme_count FROM parse_scheme_list WHERE scheme_name IS NOT NULL GROUP BY ALL
