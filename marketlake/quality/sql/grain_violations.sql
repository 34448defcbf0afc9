-- Per check and ticker, the keys that occur more than once.
-- uses: ticker_universe
WITH keys (check_name, ticker, occurrences) AS (
    SELECT 'price_day', ticker, count(*) FROM raw_daily_prices GROUP BY ticker, date_
    UNION ALL
    SELECT 'statement_metric', ticker, count(*)
    FROM raw_financials GROUP BY ticker, period_end, statement_type, metric_name
    UNION ALL
    SELECT 'fiscal_year', ticker, count(DISTINCT period_end)
    FROM raw_financials GROUP BY ticker, year(period_end)
    UNION ALL
    SELECT 'index_entry', ticker, count(ticker) FROM ticker_universe GROUP BY ticker
)
SELECT
    check_name,
    ticker,
    count(*) AS repeated_keys,
    sum(occurrences - 1)::BIGINT AS surplus_rows,
    max(occurrences) AS most_rows
FROM keys
WHERE occurrences > 1
GROUP BY ALL
