SELECT scheme_name, fund_house, aum_crore
FROM clean_house_aum JOIN clean_fund_master USING (fund_house)
QUALIFY row_number() OVER (ORDER BY aum_crore DESC, amfi_code, month) <= 5
