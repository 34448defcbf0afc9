-- Each holding's part of the variance of its currency's sector portfolio.
-- uses: fact_return_covariance
WITH holdings AS (
    SELECT
        ticker,
        currency,
        sector,
        market_cap / sum(market_cap) OVER (PARTITION BY currency, sector) AS weight
    FROM raw_company_info JOIN fact_return_covariance ON ticker = ticker_a AND ticker = ticker_b
    WHERE market_cap > 0 AND currency IS NOT NULL AND sector IS NOT NULL AND common_trading_days >= 60
),
contributions AS (
    SELECT
        own.*,
        sum(own.weight * other.weight * coalesce(covariance_annual, 0)) AS variance_contribution
    FROM holdings AS own
    JOIN holdings AS other USING (currency, sector)
    LEFT JOIN fact_return_covariance ON own.ticker = ticker_a AND other.ticker = ticker_b
    GROUP BY ALL
)
SELECT *, sum(variance_contribution) OVER (PARTITION BY currency, sector) AS portfolio_variance
FROM contributions
