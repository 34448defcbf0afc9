-- Each member's returns regressed on the mean return of its index.
-- uses: log_returns, index_members
WITH days AS (
    SELECT *, avg(log_return) OVER (PARTITION BY market_index, date) AS index_return
    FROM log_returns JOIN index_members USING (ticker)
),
fits AS (
    SELECT
        market_index,
        ticker,
        count(*) AS observations,
        covar_pop(log_return, index_return) / nullif(var_pop(index_return), 0) AS beta,
        252 * (avg(log_return) - beta * avg(index_return)) AS alpha_annual,
        nullif(corr(log_return, index_return), 'NaN') ** 2 AS r_squared
    FROM days
    GROUP BY market_index, ticker
    HAVING observations >= 60
)
SELECT fits.*, raw_company_info.beta AS provider_beta
FROM fits LEFT JOIN raw_company_info USING (ticker)
