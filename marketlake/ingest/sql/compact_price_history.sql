-- Each distinct delivery, archived if a later one of its bar came before October 2025.
SELECT
    *,
    if(
        ingested_at < max(ingested_at) FILTER (ingested_at < TIMESTAMPTZ '2025-10-01 00:00:00+00')
            OVER (PARTITION BY ticker, date_),
        'archive',
        'live'
    ) AS stored_in
FROM (SELECT DISTINCT * FROM raw_daily_prices)
