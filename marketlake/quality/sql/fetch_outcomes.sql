-- The working, empty and failed fetches per universe ticker and feed.
-- uses: index_members, judged_fetches
WITH expected AS (
    SELECT DISTINCT ticker, unnest(['prices', 'info', 'statements']) AS feed FROM index_members
)
SELECT
    ticker,
    feed,
    count(fetch_id) FILTER (entries > 0) AS ok_fetches,
    count(fetch_id) FILTER (entries = 0) AS empty_fetches,
    count(fetch_id) FILTER (entries IS NULL) AS failed_fetches,
    max(fetched_at) FILTER (entries > 0) AS last_ok_at
FROM expected LEFT JOIN judged_fetches USING (ticker, feed)
GROUP BY ALL
