-- The wide statements under their reporting names.
-- uses: silver_financials
SELECT
    ticker,
    fiscal_year,
    * EXCLUDE (ticker, fiscal_year, ingested_at, source) RENAME (equity AS book_equity)
FROM silver_financials
