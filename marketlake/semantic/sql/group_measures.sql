-- The business measures of each group of dimension rows.
-- uses: dimension_groups, fact_security_snapshot
WITH members AS (
    SELECT path, ticker, count(ticker) AS dimension_rows FROM dimension_groups GROUP BY ALL
),
facts AS (
    SELECT
        ticker,
        market_cap,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (ticker, market_cap, date_from, date_to)))
            THEN COLUMNS(* EXCLUDE (ticker, market_cap, date_from, date_to))
        END
    FROM fact_security_snapshot
)
SELECT
    path,
    sum(dimension_rows)::BIGINT AS n_securities,
    CAST(sum(market_cap) AS BIGINT) AS total_market_cap,
    avg(annualised_return) AS avg_annualised_return,
    avg(annualised_volatility) AS avg_volatility,
    avg(sharpe_ratio) AS avg_sharpe_ratio,
    avg(max_drawdown) AS avg_max_drawdown,
    max(sharpe_ratio) AS best_sharpe_ratio,
    min(max_drawdown) AS worst_max_drawdown,
    avg(beta) AS avg_beta,
    median(pe_ratio_ttm) AS median_pe_ttm,
    median(ev_ebitda) AS median_ev_ebitda,
    avg(dividend_yield) AS avg_dividend_yield,
    avg(price_to_book) AS avg_price_to_book,
    avg(return_on_equity) AS avg_return_on_equity,
    avg(operating_margin) AS avg_operating_margin
FROM members LEFT JOIN facts USING (ticker)
GROUP BY path
