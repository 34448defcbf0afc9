-- All tickers that each ticker reaches through correlations of at least 0.7.
-- uses: correlated_pairs
WITH RECURSIVE strong AS (
    SELECT ticker_a, ticker_b
    FROM correlated_pairs
    WHERE correlation >= 0.7 AND common_trading_days >= 60
),
reach (ticker, reached) AS (
    SELECT ticker_a, ticker_a FROM fact_return_covariance
    UNION
    SELECT ticker, ticker_b FROM reach JOIN strong ON reached = ticker_a
)
SELECT
    ticker,
    min(reached) AS cluster_id,
    count(*) AS cluster_size,
    (SELECT count(*) FROM strong WHERE ticker_a = ticker) AS links
FROM reach
GROUP BY ticker
