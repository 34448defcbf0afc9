-- Margins, returns, leverage and growth per company and period.
-- uses: fact_annual_financials
WITH statements AS (
    SELECT
        *,
        period_end - lag(period_end) OVER periods BETWEEN 350 AND 380 AS follows,
        lag(revenue) OVER periods AS last_revenue,
        lag(net_income) OVER periods AS last_income
    FROM fact_annual_financials
    WINDOW periods AS (PARTITION BY ticker ORDER BY period_end)
)
SELECT
    ticker,
    period_end,
    if(revenue > 0, gross_profit / revenue, NULL) AS gross_margin,
    if(revenue > 0, operating_income / revenue, NULL) AS operating_margin,
    if(revenue > 0, net_income / revenue, NULL) AS net_margin,
    if(revenue > 0, free_cash_flow / revenue, NULL) AS fcf_margin,
    if(book_equity > 0, net_income / book_equity, NULL) AS return_on_equity,
    if(total_assets > 0, net_income / total_assets, NULL) AS return_on_assets,
    if(current_liabilities > 0, current_assets / current_liabilities, NULL) AS current_ratio,
    if(ebitda > 0, net_debt / ebitda, NULL) AS net_debt_to_ebitda,
    if(follows AND last_revenue > 0, revenue / last_revenue - 1, NULL) AS revenue_growth,
    if(follows AND last_income > 0, net_income / last_income - 1, NULL) AS earnings_growth
FROM statements
