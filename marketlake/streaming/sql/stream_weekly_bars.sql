-- One bar per ticker and week from Sunday to Saturday.
-- uses: silver_daily_prices
SELECT
    ticker,
    date - dayofweek(date)::INT AS week_start,
    arg_min_null(open, date) AS open,
    max(high) AS high,
    min(low) AS low,
    arg_max(close, date) AS close,
    CAST(sum(volume) AS BIGINT) AS volume,
    count(*) AS trading_days
FROM silver_daily_prices
WHERE close > 0
GROUP BY ALL
