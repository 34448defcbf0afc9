-- Each close with the newest earnings per share delivered before its day.
-- uses: silver_daily_prices
WITH earnings AS (
    SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS delivered_on
    FROM raw_financials
    WHERE statement_type = 'income_statement' AND metric_name = 'Diluted EPS' AND isfinite(value)
)
SELECT DISTINCT ON (bars.ticker, date)
    bars.ticker,
    date,
    close,
    period_end,
    value AS eps_diluted,
    if(value > 0, close / value, NULL) AS pe_ratio
FROM silver_daily_prices AS bars
LEFT JOIN earnings ON earnings.ticker = bars.ticker AND delivered_on < date
WHERE close > 0
ORDER BY period_end DESC, earnings.ingested_at DESC
