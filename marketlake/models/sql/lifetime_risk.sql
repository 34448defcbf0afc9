-- The rounded risk figures over each ticker's whole history.
-- uses: log_returns, drawdown_series
SELECT
    ticker,
    count(*) AS trading_days,
    min(date) AS date_from,
    max(date) AS date_to,
    round(252 * mean(log_return), 4) AS annualised_return,
    round(sqrt(252 * var_samp(log_return)), 4) AS annualised_volatility,
    round(252 * mean(log_return) / nullif(sqrt(252 * var_samp(log_return)), 0), 4) AS sharpe_ratio,
    (SELECT round(min(drawdown), 4) FROM drawdown_series WHERE ticker = log_returns.ticker)
        AS max_drawdown
FROM log_returns
GROUP BY ticker
