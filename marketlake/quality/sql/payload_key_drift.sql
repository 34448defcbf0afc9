-- Each top-level key of the profile responses.
-- uses: profile_fields
WITH fields AS (
    SELECT *, key IN (
        'marketCap', 'beta', 'trailingPE', 'forwardPE', 'priceToBook', 'dividendYield',
        'trailingEps', 'returnOnEquity', 'returnOnAssets', 'debtToEquity', 'currentRatio',
        'operatingMargins', 'profitMargins', 'grossMargins', 'revenueGrowth', 'earningsGrowth'
    ) AS is_numeric
    FROM profile_fields
)
SELECT
    key AS payload_key,
    is_numeric OR key IN ('shortName', 'sector', 'industry', 'country', 'currency', 'quoteType')
        AS mapped,
    count(*) AS fetches,
    count(*) FILTER (type = 'NULL') AS null_values,
    if(is_numeric, count(*) FILTER (type <> 'NULL' AND number IS NULL), NULL) AS unreadable_values,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM fields
GROUP BY key, is_numeric
