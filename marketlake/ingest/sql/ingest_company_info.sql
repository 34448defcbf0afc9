-- The latest profiles with the declared columns.
-- uses: latest_profiles
SELECT * EXCLUDE (peg_ratio) FROM latest_profiles
