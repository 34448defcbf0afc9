-- The latest close per ticker and date as the exchange writes it.
-- uses: fetched_bars
SELECT
    ticker,
    stamp[1:10]::DATE AS trading_date,
    date_ AS utc_date,
    date_diff('minute', stamp::TIMESTAMPTZ AT TIME ZONE 'UTC', stamp[1:19]::TIMESTAMP)::INT
        AS offset_minutes,
    trading_date <> utc_date AS shifted,
    close_ AS close
FROM fetched_bars
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, trading_date ORDER BY fetched_at DESC, fetch_id DESC, bar_no DESC
)
