-- An equally weighted index per currency and sector.
-- uses: log_returns
SELECT
    currency,
    sector,
    date,
    count(*) AS members,
    avg(log_return) AS mean_log_return,
    100 * exp(sum(mean_log_return) OVER (PARTITION BY currency, sector ORDER BY date)) AS level
FROM log_returns JOIN raw_company_info USING (ticker)
WHERE currency IS NOT NULL AND sector IS NOT NULL
GROUP BY currency, sector, date
