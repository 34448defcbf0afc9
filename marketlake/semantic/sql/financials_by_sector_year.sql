-- Statement totals per currency, sector and fiscal year.
-- uses: fact_annual_financials
WITH years AS (
    SELECT DISTINCT ON (ticker, fiscal_year) * FROM fact_annual_financials ORDER BY period_end DESC
)
SELECT
    currency,
    sector,
    fiscal_year,
    count(*) AS companies,
    sum(revenue) AS revenue,
    sum(net_income) AS net_income,
    sum(free_cash_flow) AS free_cash_flow,
    sum(net_debt) AS net_debt,
    sum(net_income) FILTER (revenue IS NOT NULL)
        / nullif(greatest(sum(revenue) FILTER (net_income IS NOT NULL), 0), 0) AS net_margin
FROM years JOIN raw_company_info USING (ticker)
GROUP BY currency, sector, fiscal_year
