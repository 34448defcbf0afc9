-- The landed profiles, unchanged.
SELECT * FROM raw_company_info
