-- The runs that sent at least 20 closes of a ticker again at a new scale.
WITH ratios AS (
    SELECT *, close_ / lag(close_) OVER (PARTITION BY ticker, date_ ORDER BY ingested_at) AS ratio
    FROM (SELECT DISTINCT * FROM raw_daily_prices WHERE close_ > 0 AND isfinite(close_))
)
SELECT
    ticker,
    ingested_at,
    median(ratio) AS factor,
    count(*) AS bars,
    min(date_) AS first_date,
    max(date_) AS last_date
FROM ratios
WHERE ratio IS NOT NULL
GROUP BY ALL
HAVING bars >= 20 AND factor NOT BETWEEN 0.995 AND 1.005
