-- The return from the last close before each horizon to the last close of 2025.
-- uses: silver_daily_prices
WITH closes AS (
    SELECT ticker, date, close FROM silver_daily_prices WHERE close > 0 AND date <= '2025-12-31'
),
horizons (horizon, start) AS (
    VALUES
        ('1m', DATE '2025-11-30'), ('3m', DATE '2025-09-30'), ('ytd', DATE '2024-12-31'),
        ('1y', DATE '2024-12-31'), ('3y', DATE '2022-12-31'), ('5y', DATE '2020-12-31')
),
starts AS (
    SELECT DISTINCT ON (ticker, horizon)
        ticker, horizon, start, date AS start_date, close AS start_close
    FROM closes JOIN horizons ON date <= start
    ORDER BY date DESC
),
ends AS (
    SELECT DISTINCT ON (ticker) ticker, date AS end_date, close AS end_close
    FROM closes
    ORDER BY date DESC
)
SELECT
    * EXCLUDE (start),
    if(start - start_date <= 7 AND end_date >= '2025-12-24', end_close / start_close - 1, NULL)
        AS total_return
FROM starts JOIN ends USING (ticker)
WHERE start_date < end_date
