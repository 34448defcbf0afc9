-- How often a loss passed the 99% limit set the day before, and Kupiec's test of that rate.
-- uses: ewma_volatility
WITH days AS (
    SELECT *, lag(ewma_volatility) OVER (PARTITION BY ticker ORDER BY date) / sqrt(252) AS expected
    FROM ewma_volatility
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date) > 30
),
tickers AS (
    SELECT
        ticker,
        count(*) AS observations,
        count(*) FILTER (log_return < -2.3263478740408408 * expected) AS breaches,
        breaches / observations AS breach_rate
    FROM days
    GROUP BY ticker
    HAVING observations >= 100
)
SELECT
    *,
    2 * if(breaches > 0, breaches * ln(breach_rate / 0.01), 0)
        + 2 * if(breach_rate < 1, (observations - breaches) * ln((1 - breach_rate) / 0.99), 0)
        AS likelihood_ratio,
    likelihood_ratio > 3.841 AS rejected
FROM tickers
