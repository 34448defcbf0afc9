-- What arrived per day of loading and feed.
SELECT
    load_date,
    source,
    count(*) AS deliveries,
    count(*) - count(close_) AS null_closes,
    count(*) FILTER (load_date - date_ > 3) AS late_deliveries,
    max(load_date - date_)::INT AS max_delay_days,
    min(date_) AS first_date,
    max(date_) AS last_date
FROM (SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS load_date FROM raw_daily_prices)
GROUP BY ALL
