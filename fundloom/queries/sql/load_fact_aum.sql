SELECT row_number() OVER (ORDER BY amfi_code, month, aum_crore) AS aum_id, amfi_code,
       strftime(month, '%Y%m%d')::INT AS month_date_key, aum_crore
FROM clean_house_aum JOIN clean_fund_master USING (fund_house)
