SELECT fund_house, round(sum(exact(aum_crore)), 2)::DOUBLE AS total_aum_crore
FROM clean_house_aum JOIN clean_fund_master USING (fund_house)
GROUP BY ALL
