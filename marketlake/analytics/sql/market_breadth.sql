-- How many of each index's members of the day rose, fell, set a record or were above trend.
-- uses: silver_daily_prices
WITH judged AS (
    SELECT
        ticker,
        date,
        close - lag(close) OVER history AS move,
        count(*) OVER year = 252 AND close > max(close) OVER year AS high,
        count(*) OVER year = 252 AND close < min(close) OVER year AS low,
        count(*) OVER trend = 200 AND close > 1.000000001::DOUBLE * avg(close) OVER trend AS above
    FROM silver_daily_prices
    WHERE close > 0
    WINDOW
        history AS (PARTITION BY ticker ORDER BY date),
        year AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING),
        trend AS (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING)
),
held AS (
    SELECT DISTINCT market_index, judged.*
    FROM judged JOIN index_membership USING (ticker)
    WHERE coalesce(joined_on <= date, true) AND coalesce(date < left_on, true)
),
days AS (
    SELECT
        market_index,
        date,
        count(*) AS members,
        count(*) FILTER (move > 0) AS advancers,
        count(*) FILTER (move < 0) AS decliners,
        count(*) FILTER (high) AS new_highs,
        count(*) FILTER (low) AS new_lows,
        count(*) FILTER (above) AS above_average
    FROM held
    GROUP BY ALL
)
SELECT
    *,
    sum(advancers - decliners) OVER (PARTITION BY market_index ORDER BY date)::BIGINT
        AS advance_decline_line
FROM days
