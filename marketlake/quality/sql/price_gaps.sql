-- The runs of market days on which a ticker is absent between its first and last date.
WITH calendar AS (
    SELECT *, row_number() OVER (PARTITION BY market ORDER BY date_) AS session
    FROM (SELECT DISTINCT ends_with(ticker, '.AX') AS market, date_ FROM raw_daily_prices)
),
histories AS (
    SELECT ticker, min(date_) AS first_date, max(date_) AS last_date
    FROM raw_daily_prices
    GROUP BY ticker
),
absences AS (
    SELECT ticker, date_, session - row_number() OVER (PARTITION BY ticker ORDER BY date_) AS run
    FROM histories
    JOIN calendar ON market = ends_with(ticker, '.AX') AND date_ BETWEEN first_date AND last_date
    ANTI JOIN raw_daily_prices USING (ticker, date_)
)
SELECT ticker, min(date_) AS gap_start, max(date_) AS gap_end, count(*) AS missing_days
FROM absences
GROUP BY ticker, run
