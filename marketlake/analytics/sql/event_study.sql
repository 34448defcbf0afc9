-- Mean returns above the market on the ten trading days either side of each kind of event.
-- uses: log_returns
WITH abnormal AS (
    SELECT
        ticker,
        date,
        row_number() OVER (PARTITION BY ticker ORDER BY date) AS place,
        log_return - avg(log_return) OVER (PARTITION BY currency, date) AS excess
    FROM log_returns JOIN raw_company_info USING (ticker)
    WHERE currency IS NOT NULL
),
bounds AS (
    SELECT
        ticker,
        market_index,
        day,
        bool_or(coalesce(joined_on <= day, true) AND coalesce(day < left_on, true)) AS is_member,
        bool_or(coalesce(joined_on < day, true) AND coalesce(day <= left_on, true)) AS was_member
    FROM (SELECT ticker, market_index, unnest([joined_on, left_on]) AS day FROM index_membership)
    JOIN index_membership USING (ticker, market_index)
    WHERE day IS NOT NULL
    GROUP BY ALL
),
happenings AS (
    SELECT ticker, if(is_member, 'index_entry', 'index_exit') AS event_kind, day
    FROM bounds
    WHERE is_member != was_member
    UNION
    SELECT ticker, 'annual_report', timezone('UTC', min(ingested_at))::DATE
    FROM raw_financials
    GROUP BY ticker, period_end
),
starts AS (
    SELECT ticker, event_kind, day, min(place) AS start
    FROM happenings JOIN abnormal USING (ticker)
    WHERE date BETWEEN day AND day + 7
    GROUP BY ALL
),
means AS (
    SELECT
        event_kind,
        (place - start)::INT AS event_day,
        count(*) AS events,
        avg(excess) AS mean_abnormal_return
    FROM starts JOIN abnormal USING (ticker)
    WHERE abs(place - start) <= 10
    GROUP BY ALL
)
SELECT
    *,
    sum(mean_abnormal_return) OVER (PARTITION BY event_kind ORDER BY event_day)
        AS cumulative_abnormal_return
FROM means
