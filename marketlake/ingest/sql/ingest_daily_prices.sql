-- The most recently fetched bar per universe ticker and UTC date.
-- uses: fetched_bars, index_members
SELECT
    ticker, date_, open_, high_, low_, close_, volume_,
    TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingested_at,
    'market_feed' AS source
FROM fetched_bars SEMI JOIN index_members USING (ticker)
WHERE date_ >= DATE '2015-01-01' AND date_ < DATE '2026-04-01'
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, date_ ORDER BY fetched_at DESC, fetch_id DESC, bar_no DESC
)
