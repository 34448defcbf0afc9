-- Each ticker's most recent wide statement.
-- uses: silver_financials
SELECT DISTINCT ON (ticker) * FROM silver_financials ORDER BY period_end DESC
