-- The tickers whose set of entries differs between the loaded and the refreshed lists.
-- uses: load_index_lists
WITH loaded AS (
    SELECT 'sp100_tickers' AS list_name, * FROM sp100_tickers
    UNION ALL
    SELECT 'asx200_tickers', * FROM asx200_tickers
),
was AS (
    SELECT list_name, ticker, list_sort(list(DISTINCT [company_name, sector, exchange])) AS entries
    FROM loaded
    WHERE ticker IS NOT NULL
    GROUP BY ALL
),
becomes AS (
    SELECT list_name, ticker, list_sort(list(DISTINCT [company_name, sector, exchange])) AS entries
    FROM load_index_lists
    GROUP BY ALL
)
SELECT
    list_name,
    ticker,
    if(was.entries IS NULL, 'added', if(becomes.entries IS NULL, 'removed', 'changed')) AS change
FROM was FULL JOIN becomes USING (list_name, ticker)
WHERE was.entries IS DISTINCT FROM becomes.entries
