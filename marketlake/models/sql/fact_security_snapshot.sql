-- Lifetime risk beside the company's ratios and its enterprise value.
-- uses: lifetime_risk, latest_financials
SELECT
    lifetime_risk.*,
    market_cap, beta, pe_ratio_ttm, pe_ratio_forward, price_to_book, dividend_yield, eps_ttm,
    return_on_equity, return_on_assets, operating_margin, profit_margin, gross_margin,
    revenue_growth_yoy, earnings_growth_yoy, debt_to_equity, current_ratio,
    market_cap + net_debt AS enterprise_value,
    if(ebitda > 0, round(enterprise_value / ebitda, 2), NULL) AS ev_ebitda
FROM lifetime_risk
LEFT JOIN raw_company_info USING (ticker)
LEFT JOIN latest_financials USING (ticker)
