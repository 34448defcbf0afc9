-- The raw prices after reloading the days around the year end.
-- uses: ingest_daily_prices
WITH batch AS (
    SELECT * FROM ingest_daily_prices WHERE date_ BETWEEN DATE '2025-12-29' AND DATE '2026-01-09'
)
SELECT * FROM batch
UNION ALL
SELECT * FROM raw_daily_prices
WHERE date_ NOT BETWEEN DATE '2025-12-29' AND DATE '2026-01-09'
    OR ticker NOT IN (SELECT ticker FROM batch)
