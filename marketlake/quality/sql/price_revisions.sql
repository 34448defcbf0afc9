-- The bars whose last close differs from their first.
SELECT
    ticker,
    date_ AS date,
    count(DISTINCT ingested_at) AS versions,
    arg_min(close_, ingested_at) AS first_close,
    arg_max(close_, ingested_at) AS last_close,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at,
    (last_close - first_close) / nullif(abs(first_close), 0) AS relative_change
FROM raw_daily_prices
WHERE isfinite(close_)
GROUP BY ticker, date_
HAVING first_close <> last_close
