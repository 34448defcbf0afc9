-- The current bars with the previous close and the returns since.
-- uses: latest_deliveries
WITH finite AS (
    SELECT
        ticker,
        date_ AS date,
        if(isfinite(open_), open_, NULL) AS open,
        if(isfinite(high_), high_, NULL) AS high,
        if(isfinite(low_), low_, NULL) AS low,
        if(isfinite(close_), close_, NULL) AS close,
        volume_ AS volume,
        lag(close) OVER (PARTITION BY ticker ORDER BY date_) AS prev_close,
        ingested_at,
        source
    FROM latest_deliveries
)
SELECT
    * EXCLUDE (ingested_at, source),
    round((close - prev_close) / nullif(prev_close, 0), 6) AS daily_return,
    if(close > 0 AND prev_close > 0, round(ln(close / prev_close), 6), NULL) AS log_return,
    ingested_at,
    source
FROM finite
