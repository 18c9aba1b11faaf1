WITH flows AS (
    SELECT amfi_code, date_trunc('month', nav_date)::DATE AS month, sum(bought) AS bought, sum(sold) AS sold,
           sum(if(sold > 0, -thousandths, thousandths)) AS thousandths
    FROM priced_orders
    GROUP BY 1, 2
), months AS (
    SELECT amfi_code, month, coalesce(bought, 0) AS bought, coalesce(sold, 0) AS sold,
           coalesce(sum(thousandths) OVER (PARTITION BY amfi_code ORDER BY month), 0) AS held,
           (sign(held) * ((abs(held) * scaled(close_nav) + 500000000) // 1000000000))::DECIMAL(24, 0) * 0.01 AS closing
    FROM monthly_fund_returns LEFT JOIN flows USING (amfi_code, month)
)
SELECT m.amfi_code, m.month, coalesce(p.closing, 0)::DOUBLE AS opening_value, m.bought::DOUBLE AS purchase_amount,
       m.sold::DOUBLE AS redemption_amount,
       (m.closing - coalesce(p.closing, 0) - m.bought + m.sold)::DOUBLE AS market_effect,
       m.closing::DOUBLE AS closing_value, m.held / 1000 AS closing_units
FROM months m ASOF LEFT JOIN months p ON p.amfi_code = m.amfi_code AND m.month > p.month
