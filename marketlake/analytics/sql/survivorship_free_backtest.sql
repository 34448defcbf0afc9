-- What each fifth of an index's members of the time, by past-year return, earned in a month.
-- uses: monthly_bars
WITH held AS (
    SELECT DISTINCT
        market_index,
        months.month,
        last.ticker,
        recent.close / distant.close AS signal,
        own.close / last.close - 1 AS outcome
    FROM (SELECT DISTINCT month FROM monthly_bars) AS months
    JOIN monthly_bars AS last ON last.month = months.month - INTERVAL 1 MONTH
    JOIN monthly_bars AS recent
        ON recent.ticker = last.ticker AND recent.month = months.month - INTERVAL 2 MONTH
    JOIN monthly_bars AS distant
        ON distant.ticker = last.ticker AND distant.month = months.month - INTERVAL 13 MONTH
    JOIN index_membership AS spell ON spell.ticker = last.ticker
    LEFT JOIN monthly_bars AS own ON own.ticker = last.ticker AND own.month = months.month
    WHERE coalesce(joined_on <= months.month, true) AND coalesce(months.month < left_on, true)
),
placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY market_index, month ORDER BY signal, ticker) - 1 AS place,
        count(*) OVER (PARTITION BY market_index, month) AS tickers
    FROM held
)
SELECT
    market_index,
    month,
    (1 + 5 * place // tickers)::INT AS quintile,
    count(*) AS members,
    count(*) - count(outcome) AS unpriced,
    avg(coalesce(outcome, 0)) AS mean_return,
    median(coalesce(outcome, 0)) AS median_return
FROM placed
GROUP BY ALL
