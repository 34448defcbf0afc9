-- The failures of each test on the models.
-- uses: bronze_daily_prices, bronze_company_info, bronze_financials
-- uses: silver_daily_prices, silver_company_info, silver_financials, dim_security
-- uses: fact_security_snapshot, fact_annual_financials, fact_return_covariance
WITH results (table_name, column_name, test, failures) AS (
    SELECT 'bronze_daily_prices', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, date_, close_ FROM bronze_daily_prices)
    ) ON *)
    UNION ALL
    SELECT 'bronze_company_info', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker FROM bronze_company_info)
    ) ON *)
    UNION ALL
    SELECT 'bronze_company_info', 'ticker', 'unique', count(*)
    FROM (SELECT ticker FROM bronze_company_info GROUP BY ticker HAVING count(ticker) > 1)
    UNION ALL
    SELECT 'bronze_financials', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, period_end, statement_type, metric_name FROM bronze_financials)
    ) ON *)
    UNION ALL
    SELECT 'bronze_financials', 'statement_type', 'accepted_values', count(DISTINCT statement_type)
    FROM bronze_financials
    WHERE statement_type NOT IN ('income_statement', 'balance_sheet', 'cash_flow')
    UNION ALL
    SELECT 'silver_daily_prices', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, date, close FROM silver_daily_prices)
    ) ON *)
    UNION ALL
    SELECT 'silver_company_info', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker FROM silver_company_info)
    ) ON *)
    UNION ALL
    SELECT 'silver_company_info', 'ticker', 'unique', count(*)
    FROM (SELECT ticker FROM silver_company_info GROUP BY ticker HAVING count(ticker) > 1)
    UNION ALL
    SELECT 'silver_financials', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, period_end, fiscal_year FROM silver_financials)
    ) ON *)
    UNION ALL
    SELECT 'dim_security', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, company_name, sector, market_index FROM dim_security)
    ) ON *)
    UNION ALL
    SELECT 'dim_security', 'ticker', 'unique', count(*)
    FROM (SELECT ticker FROM dim_security GROUP BY ticker HAVING count(ticker) > 1)
    UNION ALL
    SELECT 'dim_security', 'market_index', 'accepted_values', count(DISTINCT market_index)
    FROM dim_security
    WHERE market_index NOT IN ('S&P 100', 'ASX 200')
    UNION ALL
    SELECT 'fact_security_snapshot', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, trading_days, annualised_return, annualised_volatility FROM fact_security_snapshot)
    ) ON *)
    UNION ALL
    SELECT 'fact_security_snapshot', 'ticker', 'unique', count(*)
    FROM (SELECT ticker FROM fact_security_snapshot GROUP BY ticker HAVING count(ticker) > 1)
    UNION ALL
    SELECT 'fact_annual_financials', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker, period_end, fiscal_year FROM fact_annual_financials)
    ) ON *)
    UNION ALL
    SELECT 'fact_return_covariance', name, 'not_null', value FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT ticker_a, ticker_b, correlation, common_trading_days FROM fact_return_covariance)
    ) ON *)
)
SELECT
    table_name,
    column_name,
    test,
    if(column_name IN ('company_name', 'sector', 'correlation'), 'warn', 'error') AS severity,
    failures,
    if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM results
