-- The profiles that name a ticker.
SELECT * FROM raw_company_info WHERE ticker IS NOT NULL
