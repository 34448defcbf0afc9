-- The landed price deliveries, unchanged.
SELECT * FROM raw_daily_prices
