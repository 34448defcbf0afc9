-- Each ticker's latest usable profile.
-- uses: usable_profiles
SELECT DISTINCT ON (ticker)
    * EXCLUDE (fetch_id, fetched_at, peg_ratio), fetched_at AS ingested_at, 'market_feed' AS source
FROM usable_profiles
ORDER BY fetched_at DESC, fetch_id DESC
