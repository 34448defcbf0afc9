-- Rows, bars and dates per ticker and overall.
SELECT
    ticker,
    count(*) AS row_count,
    count(DISTINCT ticker) AS ticker_count,
    count(DISTINCT (ticker, date_)) AS bar_count,
    min(date_) AS first_date,
    max(date_) AS last_date
FROM raw_daily_prices
GROUP BY ROLLUP (ticker)
