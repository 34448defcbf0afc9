-- Each bar's latest close under keys hashed from its ticker and date.
SELECT
    ticker,
    date_ AS date,
    sha256(date_ || '|' || ticker) AS price_key,
    sha256(ticker) AS security_key,
    arg_max_null(close_, ingested_at) AS close,
    max(ingested_at) AS ingested_at,
    count(*) AS deliveries
FROM raw_daily_prices
GROUP BY ticker, date_
