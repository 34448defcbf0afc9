-- The tickers whose closes stopped arriving or moving.
-- uses: silver_daily_prices
WITH closes AS (
    SELECT ticker, date, close
    FROM silver_daily_prices
    WHERE close IS NOT NULL AND date <= DATE '2025-12-31'
    WINDOW since AS (PARTITION BY ticker ORDER BY date DESC)
    QUALIFY min(close) OVER since = max(close) OVER since
)
SELECT
    ticker,
    max(date) AS last_date,
    max(close) AS last_close,
    (DATE '2025-12-31' - last_date)::INT AS days_silent,
    count(*) AS flat_bars,
    if(days_silent > 7, 'silent', 'flat') AS reason
FROM closes
GROUP BY ticker
HAVING days_silent > 7 OR flat_bars >= 10
