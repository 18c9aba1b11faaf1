SELECT fund_house, period, count(*) AS order_count, count(DISTINCT investor_id) AS active_investors
FROM (
    SELECT fund_house, investor_id, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period
    FROM kept_orders JOIN clean_fund_master USING (amfi_code)
)
GROUP BY ALL
