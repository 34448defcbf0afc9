-- The risk figures per ticker and calendar year.
-- uses: silver_daily_prices
WITH bars AS (
    SELECT *, max(close) OVER (PARTITION BY ticker, year(date) ORDER BY date) AS peak
    FROM silver_daily_prices
)
SELECT
    ticker,
    year(date)::INT AS year,
    count(log_return) AS trading_days,
    252 * avg(log_return) AS annualised_return,
    sqrt(252 * var_samp(log_return)) AS annualised_volatility,
    annualised_return / nullif(annualised_volatility, 0) AS sharpe_ratio,
    min((close - peak) / peak) FILTER (peak > 0) AS max_drawdown
FROM bars
GROUP BY ticker, year(date)
HAVING trading_days > 0
