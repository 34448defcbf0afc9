-- Every ordered pair of tickers, measured over the recent dates on which both have a return.
-- uses: log_returns
WITH recent AS (
    SELECT ticker, sector, date, log_return AS move
    FROM log_returns LEFT JOIN raw_company_info USING (ticker)
    WHERE date >= DATE '2025-12-31' - 252
),
moments AS (
    SELECT
        one.ticker AS ticker_a,
        other.ticker AS ticker_b,
        one.sector AS sector_a,
        other.sector AS sector_b,
        count(*) AS days,
        covar_samp(one.move, other.move) AS covariance,
        sqrt(var_samp(one.move) * var_samp(other.move)) AS scale
    FROM recent AS one JOIN recent AS other USING (date)
    GROUP BY ALL
)
SELECT
    ticker_a,
    ticker_b,
    round(covariance / nullif(scale, 0), 6) AS correlation,
    round(covariance, 10) AS covariance_daily,
    round(252 * covariance, 6) AS covariance_annual,
    days AS common_trading_days,
    sector_a,
    sector_b
FROM moments
