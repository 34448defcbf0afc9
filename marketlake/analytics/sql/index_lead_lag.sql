-- The correlation of each index's return with another's some calendar days later.
-- uses: log_returns, index_members
WITH days AS (
    SELECT market_index, date, avg(log_return) AS move
    FROM log_returns JOIN index_members USING (ticker)
    GROUP BY ALL
)
SELECT
    one.market_index AS index_a,
    other.market_index AS index_b,
    (other.date - one.date)::INT AS days_later,
    count(*) AS common_days,
    nullif(corr(one.move, other.move), 'NaN') AS correlation
FROM days AS one JOIN days AS other
    ON one.market_index < other.market_index AND other.date BETWEEN one.date - 3 AND one.date + 3
GROUP BY ALL
