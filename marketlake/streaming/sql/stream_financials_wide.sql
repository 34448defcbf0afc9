-- The stream ends at the batch model.
-- uses: silver_financials
SELECT * FROM silver_financials
