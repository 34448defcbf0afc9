-- Traded value, price impact and range volatility over the recent bars.
-- uses: silver_daily_prices
SELECT
    ticker,
    count(*) AS trading_days,
    count(*) FILTER (volume = 0) AS idle_days,
    median(close * volume) FILTER (volume >= 0) AS median_traded_value,
    1e6 * avg(if(open > 0 AND volume > 0, abs(ln(close / open)) / (close * volume), NULL))
        AS price_impact,
    sqrt(252 * avg(if(high >= low AND low > 0, ln(high / low) ** 2, NULL)) / (4 * ln(2)))
        AS range_volatility
FROM silver_daily_prices
WHERE close > 0 AND date BETWEEN DATE '2025-12-31' - 252 AND DATE '2025-12-31'
GROUP BY ticker
