-- Each universe ticker's latest profile fetch, all null unless that one is usable.
-- uses: usable_profiles, index_members
WITH latest AS (
    SELECT ticker, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
    FROM index_members LEFT JOIN info_payloads USING (ticker)
    GROUP BY ticker
)
SELECT
    * EXCLUDE (fetch_id, fetched_at, peg_ratio),
    TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingested_at,
    'market_feed' AS source,
    peg_ratio
FROM latest LEFT JOIN usable_profiles USING (ticker, fetch_id)
