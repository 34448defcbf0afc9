-- The volatility from the recursion over each ticker's returns so far.
-- uses: log_returns
SELECT
    *,
    sqrt(252 * list_reduce(
        list(log_return * log_return) OVER (PARTITION BY ticker ORDER BY date),
        lambda variance, square: 0.94 * variance + 0.06 * square
    )) AS ewma_volatility
FROM log_returns
