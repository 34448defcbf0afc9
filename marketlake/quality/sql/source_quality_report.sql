-- The failures of each test on the landed tables and index lists.
WITH results (table_name, column_name, test, failures) AS (
    SELECT 'raw_daily_prices', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, date_, close_, ingested_at, source FROM raw_daily_prices)
    ) ON *)
    UNION ALL
    SELECT 'raw_company_info', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, ingested_at, source FROM raw_company_info)
    ) ON *)
    UNION ALL
    SELECT 'raw_company_info', 'ticker', 'unique', count(*)
    FROM (SELECT ticker FROM raw_company_info GROUP BY ticker HAVING count(ticker) > 1)
    UNION ALL
    SELECT 'raw_financials', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT * EXCLUDE (value) FROM raw_financials)
    ) ON *)
    UNION ALL
    SELECT 'raw_financials', 'statement_type', 'accepted_values', count(DISTINCT statement_type)
    FROM raw_financials
    WHERE statement_type NOT IN ('income_statement', 'balance_sheet', 'cash_flow')
    UNION ALL
    SELECT 'sp100_tickers', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, company_name, sector FROM sp100_tickers)
    ) ON *)
    UNION ALL
    SELECT 'sp100_tickers', 'ticker', 'unique', count(*)
    FROM (SELECT ticker FROM sp100_tickers GROUP BY ticker HAVING count(ticker) > 1)
    UNION ALL
    SELECT 'asx200_tickers', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, company_name, sector FROM asx200_tickers)
    ) ON *)
    UNION ALL
    SELECT 'asx200_tickers', 'ticker', 'unique', count(*)
    FROM (SELECT ticker FROM asx200_tickers GROUP BY ticker HAVING count(ticker) > 1)
)
SELECT
    table_name, column_name, test, 'error' AS severity, failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM results
