-- The rows that fail each test on the landed tables and index lists, counted by ticker.
WITH entries AS (
    SELECT 'sp100_tickers' AS list_name, * FROM sp100_tickers
    UNION ALL
    SELECT 'asx200_tickers', * FROM asx200_tickers
),
required (table_name, ticker, is_null) AS (
    SELECT 'raw_daily_prices', ticker, MAP {
        'ticker': ticker IS NULL, 'date_': date_ IS NULL, 'close_': close_ IS NULL,
        'ingested_at': ingested_at IS NULL, 'source': source IS NULL
    } FROM raw_daily_prices
    UNION ALL
    SELECT 'raw_company_info', ticker, MAP {
        'ticker': ticker IS NULL, 'ingested_at': ingested_at IS NULL, 'source': source IS NULL
    } FROM raw_company_info
    UNION ALL
    SELECT 'raw_financials', ticker, MAP {
        'ticker': ticker IS NULL, 'period_end': period_end IS NULL,
        'statement_type': statement_type IS NULL, 'metric_name': metric_name IS NULL,
        'ingested_at': ingested_at IS NULL, 'source': source IS NULL
    } FROM raw_financials
    UNION ALL
    SELECT list_name, ticker, MAP {
        'ticker': ticker IS NULL, 'company_name': company_name IS NULL, 'sector': sector IS NULL
    } FROM entries
),
failures (table_name, column_name, test, ticker) AS (
    SELECT table_name, cell.key, 'not_null', ticker
    FROM (SELECT table_name, ticker, unnest(map_entries(is_null)) AS cell FROM required)
    WHERE cell.value
    UNION ALL
    SELECT 'raw_financials', 'statement_type', 'accepted_values', ticker
    FROM raw_financials
    WHERE statement_type NOT IN ('income_statement', 'balance_sheet', 'cash_flow')
    UNION ALL
    SELECT 'raw_company_info', 'ticker', 'unique', ticker
    FROM raw_company_info
    QUALIFY count(ticker) OVER (PARTITION BY ticker) > 1
    UNION ALL
    SELECT list_name, 'ticker', 'unique', ticker
    FROM entries
    QUALIFY count(ticker) OVER (PARTITION BY list_name, ticker) > 1
)
SELECT *, count(*) AS failing_rows FROM failures GROUP BY ALL
