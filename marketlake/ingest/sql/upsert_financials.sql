-- The current figures after merging the fetched ones.
-- uses: ingest_financials
WITH kept AS (
    SELECT DISTINCT ON (ticker, period_end, statement_type, metric_name) *
    FROM raw_financials
    ORDER BY ingested_at DESC
),
fresh AS (
    SELECT DISTINCT ON (ticker, period_end, statement_type, metric_name) *
    FROM ingest_financials
    ORDER BY value DESC NULLS LAST
),
changes AS (
    SELECT fresh.*, if(kept.ticker IS NULL, 'inserted', 'updated') AS change
    FROM fresh LEFT JOIN kept USING (ticker, period_end, statement_type, metric_name)
    WHERE kept.ticker IS NULL OR fresh.value IS NOT NULL AND fresh.value IS DISTINCT FROM kept.value
)
SELECT * FROM changes
UNION ALL
SELECT *, 'unchanged'
FROM kept ANTI JOIN changes USING (ticker, period_end, statement_type, metric_name)
