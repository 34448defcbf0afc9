-- Each fetch once, with the number of entries in its response; null if it failed.
SELECT 'prices' AS feed, fetch_id, ticker, fetched_at,
    if(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', json_array_length(body), NULL) AS entries
FROM price_payloads
UNION
SELECT 'info', fetch_id, ticker, fetched_at,
    if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', len(json_keys(body)), NULL)
FROM info_payloads
UNION
SELECT 'statements', fetch_id, ticker, fetched_at, list_max([
    coalesce(len(frame.periods) * len(frame.metric_rows), 0)
    FOR frame IN [income_statement, balance_sheet, cash_flow] IF frame IS NOT NULL
])
FROM statement_payloads
