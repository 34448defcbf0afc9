-- Each close with its running peak and its fall from it.
-- uses: silver_daily_prices
WITH peaks AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS running_peak
    FROM silver_daily_prices
    WHERE close IS NOT NULL
)
SELECT
    *,
    min(date) OVER (PARTITION BY ticker, running_peak) AS peak_date,
    (close - running_peak) / running_peak AS drawdown
FROM peaks
WHERE running_peak > 0
