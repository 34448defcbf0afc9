-- The greatest delivered value of each mapped metric, per ticker and period.
WITH figures AS (
    SELECT
        ticker,
        period_end,
        [statement_type, metric_name] AS name,
        max(value) FILTER (NOT isnan(value)) AS value,
        max(ingested_at) AS ingested_at,
        max(source) AS source
    FROM raw_financials
    GROUP BY ALL
),
periods AS (
    SELECT
        ticker,
        period_end,
        map_from_entries(list((name, value))) AS figure,
        max(ingested_at) AS ingested_at,
        max(source) AS source
    FROM figures
    GROUP BY ALL
)
SELECT
    ticker,
    period_end,
    year(period_end)::INT AS fiscal_year,
    figure[['income_statement', 'Total Revenue']] AS revenue,
    figure[['income_statement', 'Gross Profit']] AS gross_profit,
    figure[['income_statement', 'Operating Income']] AS operating_income,
    figure[['income_statement', 'EBIT']] AS ebit,
    figure[['income_statement', 'EBITDA']] AS ebitda,
    figure[['income_statement', 'Net Income']] AS net_income,
    figure[['income_statement', 'Basic EPS']] AS eps_basic,
    figure[['income_statement', 'Diluted EPS']] AS eps_diluted,
    figure[['balance_sheet', 'Total Assets']] AS total_assets,
    figure[['balance_sheet', 'Stockholders Equity']] AS equity,
    figure[['balance_sheet', 'Total Debt']] AS total_debt,
    figure[['balance_sheet', 'Cash And Cash Equivalents']] AS cash,
    figure[['balance_sheet', 'Current Assets']] AS current_assets,
    figure[['balance_sheet', 'Current Liabilities']] AS current_liabilities,
    figure[['cash_flow', 'Operating Cash Flow']] AS operating_cash_flow,
    figure[['cash_flow', 'Capital Expenditure']] AS capex,
    figure[['cash_flow', 'Free Cash Flow']] AS free_cash_flow,
    total_debt - cash AS net_debt,
    ingested_at,
    source
FROM periods
