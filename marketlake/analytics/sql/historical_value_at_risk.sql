-- The loss at the edge of each ticker's worst returns, and their mean loss.
-- uses: log_returns
WITH histories AS (
    SELECT ticker, list_sort(list(log_return)) AS worst_first, unnest([95, 99]) AS confidence_pct
    FROM log_returns
    GROUP BY ticker
    HAVING count(*) >= 100
)
SELECT
    ticker,
    confidence_pct,
    len(worst_first) AS observations,
    (observations * (100 - confidence_pct) + 99) // 100 AS tail_days,
    -worst_first[tail_days] AS value_at_risk,
    -list_avg(worst_first[1:tail_days]) AS expected_shortfall
FROM histories
