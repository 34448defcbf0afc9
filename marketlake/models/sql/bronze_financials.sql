-- The landed statement figures, unchanged.
SELECT * FROM raw_financials
