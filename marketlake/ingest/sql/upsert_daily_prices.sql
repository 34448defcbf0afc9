-- The current bars after merging the fetched ones.
-- uses: ingest_daily_prices, latest_deliveries
WITH changes AS (
    SELECT fresh.*, if(kept.ticker IS NULL, 'inserted', 'updated') AS change
    FROM ingest_daily_prices AS fresh LEFT JOIN latest_deliveries AS kept USING (ticker, date_)
    WHERE kept.ticker IS NULL
        OR fresh.close_ IS NOT NULL
        AND (fresh.open_, fresh.high_, fresh.low_, fresh.close_, fresh.volume_)
            IS DISTINCT FROM (kept.open_, kept.high_, kept.low_, kept.close_, kept.volume_)
)
SELECT * FROM changes
UNION ALL
SELECT *, 'unchanged' FROM latest_deliveries ANTI JOIN changes USING (ticker, date_)
