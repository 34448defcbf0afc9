-- The runs of closes below an earlier peak that lose a tenth or more.
-- uses: silver_daily_prices
WITH closes AS (
    SELECT ticker, date, close FROM silver_daily_prices WHERE close > 0
),
highs AS (
    SELECT * FROM closes QUALIFY close = max(close) OVER (PARTITION BY ticker ORDER BY date)
),
peaks AS (
    SELECT
        ticker,
        date AS peak_date,
        close AS peak_close,
        lead(date) OVER (PARTITION BY ticker ORDER BY date) AS recovery_date
    FROM highs
)
SELECT
    closes.ticker,
    peak_date,
    peak_close,
    arg_min(date, (close, date)) AS trough_date,
    min(close) AS trough_close,
    (trough_close - peak_close) / peak_close AS depth,
    recovery_date,
    count(*) - 1 AS bars_under_water
FROM closes ASOF JOIN peaks ON closes.ticker = peaks.ticker AND date >= peak_date
GROUP BY closes.ticker, peak_date, peak_close, recovery_date
HAVING depth <= -0.1
