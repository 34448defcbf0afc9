-- The bars that have a log return.
-- uses: silver_daily_prices
SELECT ticker, date, log_return FROM silver_daily_prices WHERE log_return IS NOT NULL
