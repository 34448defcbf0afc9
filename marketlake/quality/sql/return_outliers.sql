-- The returns with a robust z-score beyond 6.
-- uses: log_returns
WITH usual AS (
    SELECT ticker, median(log_return) AS median_return, mad(log_return) AS mad
    FROM log_returns
    GROUP BY ticker
    HAVING count(*) >= 30
)
SELECT *, 0.6745 * (log_return - median_return) / nullif(mad, 0) AS score
FROM log_returns JOIN usual USING (ticker)
WHERE abs(score) > 6
