WITH days AS (
    SELECT *, (nav - lag(nav) OVER past) / lag(nav) OVER past AS step, max(nav) OVER past AS peak,
           (peak - nav) / peak * 100 AS drawdown
    FROM observed_prices
    WINDOW past AS (PARTITION BY amfi_code ORDER BY date)
), troughs AS (
    SELECT DISTINCT ON (amfi_code) * FROM days WHERE drawdown > 0 ORDER BY drawdown DESC, date
)
SELECT amfi_code, count(*) - 1 AS return_count, stddev_samp(d.step) * 100 AS volatility_percent,
       max(d.drawdown) AS max_drawdown_percent, min(d.date) FILTER (d.nav = t.peak) AS peak_date,
       min(t.date) AS trough_date, min(d.date) FILTER (d.date > t.date AND d.nav >= t.peak) AS recovery_date
FROM days d LEFT JOIN troughs t USING (amfi_code)
GROUP BY amfi_code
HAVING count(*) >= 3
