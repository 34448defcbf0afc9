-- The fetched bars whose ticker and date are not landed yet.
-- uses: ingest_daily_prices
SELECT * FROM ingest_daily_prices ANTI JOIN raw_daily_prices USING (ticker, date_)
