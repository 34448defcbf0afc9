-- One row per price fetch and bar with a readable date.
WITH arrays AS (
    SELECT DISTINCT fetch_id, ticker, fetched_at, json_extract(TRY_CAST(body AS JSON), '$[*]') AS bars
    FROM price_payloads
),
entries AS (
    SELECT * EXCLUDE (bars), generate_subscripts(bars, 1)::INT AS bar_no, lower(unnest(bars)) AS bar
    FROM arrays
),
fields AS (
    SELECT *, upper(bar ->> 'date') AS stamp, [
        if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(text AS DOUBLE), NULL)
        FOR text IN json_extract_string(bar, ['open', 'high', 'low', 'close', 'volume'])
    ] AS numbers
    FROM entries
)
SELECT
    fetch_id,
    fetched_at,
    bar_no,
    ticker,
    stamp,
    (TRY_CAST(stamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS date_,
    numbers[1] AS open_,
    numbers[2] AS high_,
    numbers[3] AS low_,
    numbers[4] AS close_,
    coalesce(TRY_CAST(trunc(numbers[5]) AS BIGINT), 0) AS volume_
FROM fields
WHERE regexp_matches(stamp, 'T.*(Z|[+-]\d\d:\d\d)$') AND date_ IS NOT NULL
