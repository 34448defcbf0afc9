-- The correlations between different tickers per ordered pair of sectors.
-- uses: correlated_pairs
SELECT
    sector_a,
    sector_b,
    count(*) AS pair_count,
    avg(correlation) AS avg_correlation,
    min(correlation) AS min_correlation,
    max(correlation) AS max_correlation,
    avg(covariance_annual) AS avg_covariance_annual
FROM correlated_pairs
GROUP BY ALL
