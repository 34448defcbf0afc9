-- The working, empty and failed fetches per UTC day and feed.
-- uses: judged_fetches
SELECT
    (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
    feed,
    count(*) FILTER (entries > 0) AS ok_fetches,
    count(*) FILTER (entries = 0) AS empty_fetches,
    count(*) FILTER (entries IS NULL) AS failed_fetches
FROM judged_fetches
GROUP BY ALL
