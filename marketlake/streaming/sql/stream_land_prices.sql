-- Every fetch's bars, once.
-- uses: fetched_bars
SELECT * EXCLUDE (fetched_at, stamp), fetched_at AS ingested_at FROM fetched_bars
