-- The landed profiles and the latest ones, which have one more column.
-- uses: latest_profiles
SELECT * FROM raw_company_info UNION ALL BY NAME SELECT * FROM latest_profiles
