-- The tickers that some table lacks.
-- uses: index_members
WITH tickers AS (
    SELECT ticker FROM index_members
    UNION SELECT ticker FROM raw_company_info
    UNION SELECT ticker FROM raw_daily_prices
    UNION SELECT ticker FROM raw_financials
),
flags AS (
    SELECT
        ticker,
        ticker IN (SELECT ticker FROM index_members) AS in_lists,
        ticker IN (SELECT ticker FROM raw_company_info) AS has_info,
        ticker IN (SELECT ticker FROM raw_daily_prices) AS has_prices,
        ticker IN (SELECT ticker FROM raw_financials) AS has_financials
    FROM tickers
)
SELECT *, (has_prices OR has_financials) AND NOT has_info AS orphan_fact
FROM flags
WHERE NOT (in_lists AND has_info AND has_prices AND has_financials)
