-- Each ticker's correlation with the securities of each index.
-- uses: correlated_pairs, dim_security
SELECT
    ticker_a,
    market_index AS market_index_b,
    count(*) AS peer_count,
    avg(correlation) AS avg_correlation,
    max(correlation) AS max_correlation
FROM correlated_pairs
JOIN (SELECT DISTINCT ticker, market_index FROM dim_security) ON ticker = ticker_b
GROUP BY ALL
