-- Every entry of both index lists, tagged with its index.
SELECT ticker, exchange, 'S&P 100' AS market_index FROM sp100_tickers
UNION ALL
SELECT ticker, exchange, 'ASX 200' FROM asx200_tickers
