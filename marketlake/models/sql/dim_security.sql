-- Each company once per index entry, or once if it has none.
-- uses: ticker_universe
SELECT ticker, company_name, sector, industry, country, currency, exchange, market_index
FROM raw_company_info LEFT JOIN ticker_universe USING (ticker)
