-- Market capitalisations and annual figures in US dollars, and the total of the former.
-- uses: fact_annual_financials
WITH rates AS (
    FROM (SELECT DISTINCT ON (currency, rate_date) * FROM fx_rates ORDER BY ingested_at DESC)
    WHERE usd_per_unit > 0 AND isfinite(usd_per_unit)
),
amounts AS (
    SELECT ticker, item, period_end AS value_date, currency, amount
    FROM (
        UNPIVOT fact_annual_financials
        ON COLUMNS(* EXCLUDE (ticker, fiscal_year, period_end)) INTO NAME item VALUE amount
    )
    LEFT JOIN raw_company_info USING (ticker)
    WHERE isfinite(amount)
    UNION ALL
    SELECT ticker, 'market_cap', timezone('UTC', ingested_at)::DATE, currency, market_cap::DOUBLE
    FROM raw_company_info
    WHERE market_cap IS NOT NULL
),
rated AS (
    SELECT *, CASE
        WHEN currency = 'USD' THEN 1
        WHEN item IN (
            'market_cap', 'net_debt', 'total_assets', 'book_equity', 'total_debt', 'cash',
            'current_assets', 'current_liabilities'
        ) THEN (
            SELECT arg_max(usd_per_unit, rate_date) FROM rates
            WHERE rates.currency = amounts.currency AND rate_date <= value_date
        )
        ELSE (
            SELECT avg(usd_per_unit) FROM rates
            WHERE rates.currency = amounts.currency AND value_date - rate_date BETWEEN 0 AND 364
        )
    END AS rate
    FROM amounts
)
SELECT *, amount * rate AS amount_usd FROM rated
UNION ALL BY NAME
SELECT 'total_market_cap' AS item, sum(amount * rate) AS amount_usd
FROM rated
WHERE rated.item = 'market_cap'
