-- The figures delivered with more than one value.
SELECT
    ticker,
    period_end,
    statement_type,
    metric_name,
    count(DISTINCT ingested_at) AS versions,
    arg_min(value, ingested_at) AS first_value,
    arg_max(value, ingested_at) AS last_value,
    max(ingested_at) AS last_ingested_at,
    max(value) AS greatest_value,
    greatest_value <> last_value AS greatest_is_outdated,
    (last_value - first_value) / nullif(abs(first_value), 0) AS relative_change
FROM raw_financials
WHERE isfinite(value)
GROUP BY ticker, period_end, statement_type, metric_name
HAVING count(DISTINCT value) > 1
