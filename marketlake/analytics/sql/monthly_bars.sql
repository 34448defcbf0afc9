-- One bar per ticker and month, with the return since the month before.
-- uses: silver_daily_prices
WITH months AS (
    SELECT
        ticker,
        date_trunc('month', date)::DATE AS month,
        arg_min_null(open, date) AS open,
        max(high) AS high,
        min(low) AS low,
        arg_max(close, date) AS close,
        CAST(sum(volume) AS BIGINT) AS volume,
        count(*) AS trading_days
    FROM silver_daily_prices
    WHERE close > 0
    GROUP BY ALL
)
SELECT months.*, months.close / earlier.close - 1 AS monthly_return
FROM months
LEFT JOIN months AS earlier
    ON earlier.ticker = months.ticker AND earlier.month = months.month - INTERVAL 1 MONTH
