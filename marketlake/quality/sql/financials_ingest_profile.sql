-- The size and range of the landed statements.
SELECT
    count(*) AS row_count,
    count(DISTINCT ticker) AS ticker_count,
    coalesce(list_sort(list(DISTINCT statement_type)), []) AS statement_types,
    count(DISTINCT metric_name) AS metric_count,
    min(period_end) AS first_period,
    max(period_end) AS last_period
FROM raw_financials
