-- The share of each index's reporting periods that have a value for each metric.
-- uses: index_members
WITH figures AS (
    SELECT *, count(DISTINCT (ticker, period_end)) OVER (PARTITION BY market_index) AS periods
    FROM raw_financials JOIN index_members USING (ticker)
)
SELECT
    market_index,
    statement_type,
    metric_name,
    periods,
    count(DISTINCT (ticker, period_end)) FILTER (NOT isnan(value)) AS filled_periods,
    filled_periods / periods AS coverage
FROM figures
GROUP BY market_index, statement_type, metric_name, periods
