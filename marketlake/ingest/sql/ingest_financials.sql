-- The cells of each universe ticker's latest statement fetch.
-- uses: index_members
WITH latest AS (
    SELECT * FROM statement_payloads SEMI JOIN index_members USING (ticker)
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC)
),
metrics AS (
    SELECT ticker, statement_type, frame.periods, unnest(frame.metric_rows) AS line
    FROM latest UNPIVOT (frame FOR statement_type IN (income_statement, balance_sheet, cash_flow))
),
cells AS (
    SELECT *, unnest(periods) AS period, unnest(line.cells) AS cell FROM metrics
)
SELECT
    ticker,
    TRY_CAST(period AS DATE) AS period_end,
    statement_type,
    line.metric AS metric_name,
    CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(cell AS DOUBLE)
    END AS value,
    TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingested_at,
    'market_feed' AS source
FROM cells
WHERE regexp_full_match(period, '\d{4}-\d\d-\d\d')
    AND period_end IS NOT NULL
    AND metric_name IS NOT NULL
