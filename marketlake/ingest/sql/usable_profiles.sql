-- The attributes of each profile fetch whose body is an object with at least one key.
-- uses: profile_fields
SELECT
    fetch_id,
    fetched_at,
    ticker,
    any_value(text) FILTER (key = 'shortName') AS company_name,
    any_value(text) FILTER (key = 'sector') AS sector,
    any_value(text) FILTER (key = 'industry') AS industry,
    any_value(text) FILTER (key = 'country') AS country,
    any_value(text) FILTER (key = 'currency') AS currency,
    any_value(text) FILTER (key = 'quoteType') AS quote_type,
    TRY_CAST(trunc(any_value(number) FILTER (key = 'marketCap')) AS BIGINT) AS market_cap,
    any_value(number) FILTER (key = 'beta') AS beta,
    any_value(number) FILTER (key = 'trailingPE') AS pe_ratio_ttm,
    any_value(number) FILTER (key = 'forwardPE') AS pe_ratio_forward,
    any_value(number) FILTER (key = 'priceToBook') AS price_to_book,
    any_value(number) FILTER (key = 'dividendYield') AS dividend_yield,
    any_value(number) FILTER (key = 'trailingEps') AS eps_ttm,
    any_value(number) FILTER (key = 'returnOnEquity') AS return_on_equity,
    any_value(number) FILTER (key = 'returnOnAssets') AS return_on_assets,
    any_value(number) FILTER (key = 'debtToEquity') AS debt_to_equity,
    any_value(number) FILTER (key = 'currentRatio') AS current_ratio,
    any_value(number) FILTER (key = 'operatingMargins') AS operating_margin,
    any_value(number) FILTER (key = 'profitMargins') AS profit_margin,
    any_value(number) FILTER (key = 'grossMargins') AS gross_margin,
    any_value(number) FILTER (key = 'revenueGrowth') AS revenue_growth_yoy,
    any_value(number) FILTER (key = 'earningsGrowth') AS earnings_growth_yoy,
    any_value(number) FILTER (key = 'pegRatio') AS peg_ratio
FROM profile_fields
GROUP BY ALL
