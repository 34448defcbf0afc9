-- The cells of the matrix from the sector with the most companies to the next largest.
-- uses: fact_return_covariance
WITH largest AS (
    SELECT list(sector ORDER BY companies DESC, sector)[:2] AS sectors
    FROM (SELECT sector, count(*) AS companies FROM raw_company_info GROUP BY sector)
    WHERE sector IS NOT NULL
)
SELECT * FROM fact_return_covariance
WHERE sector_a = (SELECT sectors[1] FROM largest) AND sector_b = (SELECT sectors[-1] FROM largest)
