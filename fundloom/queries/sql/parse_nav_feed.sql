SELECT row_no, whole_number(f[1]) AS scheme_code, strip(f[2]) AS isin_growth_or_div_payout,
       strip(f[3]) AS isin_div_reinvestment, strip(f[4]) AS scheme_name, number(f[5]) AS net_asset_value,
       named_month_date(f[6]) AS date
FROM (SELECT row_no, string_split(line_text, ';') AS f FROM nav_feed_lines)
WHERE len(f) = 6 AND strip(f[1]) <> 'Scheme Code'
