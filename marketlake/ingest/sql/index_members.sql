-- Each ticker once per index that lists it.
-- uses: ticker_universe
SELECT DISTINCT market_index, ticker FROM ticker_universe WHERE ticker IS NOT NULL
