-- The risk figures over each run of 63 returns.
-- uses: log_returns
SELECT
    ticker,
    date,
    252 * avg(log_return) OVER run AS annualised_return,
    if(
        min(log_return) OVER run < max(log_return) OVER run,
        sqrt(252 * var_samp(log_return) OVER run),
        0
    ) AS annualised_volatility,
    annualised_return / nullif(annualised_volatility, 0) AS sharpe_ratio
FROM log_returns
WINDOW run AS (PARTITION BY ticker ORDER BY date ROWS 62 PRECEDING)
QUALIFY count(*) OVER run = 63
