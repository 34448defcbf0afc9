-- What each fifth of the market, by past-year return, earned in a month.
-- uses: monthly_bars
WITH placed AS (
    SELECT
        held.month,
        held.monthly_return,
        row_number() OVER (
            PARTITION BY held.month ORDER BY recent.close / distant.close, held.ticker
        ) - 1 AS place,
        count(*) OVER (PARTITION BY held.month) AS tickers
    FROM monthly_bars AS held
    JOIN monthly_bars AS recent
        ON recent.ticker = held.ticker AND recent.month = held.month - INTERVAL 2 MONTH
    JOIN monthly_bars AS distant
        ON distant.ticker = held.ticker AND distant.month = held.month - INTERVAL 13 MONTH
    WHERE held.monthly_return IS NOT NULL
)
SELECT
    month,
    (1 + 5 * place // tickers)::INT AS quintile,
    count(*) AS members,
    avg(monthly_return) AS mean_return,
    median(monthly_return) AS median_return
FROM placed
GROUP BY ALL
