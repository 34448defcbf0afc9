-- Each ticker's last bar.
-- uses: silver_daily_prices
SELECT DISTINCT ON (ticker) ticker, date, close, prev_close, daily_return, ingested_at
FROM silver_daily_prices
ORDER BY date DESC
