WITH snapshot AS (
    FROM clean_house_aum JOIN clean_fund_master USING (fund_house) QUALIFY month = max(month) OVER ()
), totals(report_name, report_month, row_count, control_total) AS (
    SELECT 'top_funds_by_aum', max(month), count(*), sum(aum_crore) FROM (FROM snapshot ORDER BY aum_crore DESC LIMIT 5)
    UNION ALL SELECT 'aum_by_fund_house', max(month), count(*), sum(total)
    FROM (SELECT fund_house, month, round(sum(exact(aum_crore)), 2)::DOUBLE AS total FROM snapshot GROUP BY ALL)
    UNION ALL SELECT 'monthly_avg_nav', NULL, count(*), sum(avg_monthly_nav) FROM monthly_avg_nav
    UNION ALL SELECT 'sip_yoy_growth', NULL, count(*), sum(total_sip_crore) FROM sip_yoy_growth
    UNION ALL SELECT 'transactions_by_state', NULL, count(*), sum(total_amount) FROM transactions_by_state
    UNION ALL SELECT 'low_expense_funds', NULL, count(*), sum(expense_ratio) FROM low_expense_funds
    UNION ALL SELECT 'top_funds_by_return', NULL, count(*), sum(one_year_return_percent) FROM top_funds_by_return
    UNION ALL SELECT 'monthly_transactions', NULL, count(*), sum(total_amount) FROM monthly_transactions
    UNION ALL SELECT 'latest_nav', NULL, count(*), sum(nav) FROM latest_nav
    UNION ALL SELECT 'return_anomalies', NULL, count(*), sum(total_return_percent) FROM return_anomalies
)
SELECT * REPLACE (coalesce(control_total, 0) AS control_total) FROM totals
