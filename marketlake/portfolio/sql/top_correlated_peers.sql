-- Each ticker's five most correlated peers over at least 60 shared days.
-- uses: correlated_pairs
SELECT
    ticker_a AS ticker,
    (row_number() OVER (PARTITION BY ticker_a ORDER BY correlation DESC, ticker_b))::INT AS peer_rank,
    ticker_b AS peer,
    correlation,
    common_trading_days,
    sector_b AS peer_sector
FROM correlated_pairs
WHERE common_trading_days >= 60
QUALIFY peer_rank <= 5
