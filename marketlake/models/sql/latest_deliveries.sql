-- The latest delivery of each bar.
SELECT DISTINCT ON (ticker, date_) * FROM raw_daily_prices ORDER BY ingested_at DESC
