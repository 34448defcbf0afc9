-- One row per stretch of fetches with equal name and classification.
-- uses: usable_profiles
WITH states AS (
    SELECT DISTINCT ON (ticker, fetched_at)
        *, [company_name, sector, industry, country, currency] AS state
    FROM usable_profiles
    ORDER BY fetch_id DESC
),
openings AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticker ORDER BY fetched_at)
)
SELECT
    ticker,
    (row_number() OVER versions)::INT AS version,
    company_name, sector, industry, country, currency,
    fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY ticker ORDER BY fetched_at)
