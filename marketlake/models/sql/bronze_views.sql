-- The rows and filled values of every bronze column.
WITH counts AS (
    SELECT 'bronze_daily_prices' AS view_name, count(*) AS row_count,
        (SELECT to_json(filled) FROM (SELECT count(COLUMNS(*)) FROM raw_daily_prices) AS filled) AS filled
    FROM raw_daily_prices
    UNION ALL
    SELECT 'bronze_company_info', count(*),
        (SELECT to_json(filled) FROM (SELECT count(COLUMNS(*)) FROM raw_company_info) AS filled)
    FROM raw_company_info
    UNION ALL
    SELECT 'bronze_financials', count(*),
        (SELECT to_json(filled) FROM (SELECT count(COLUMNS(*)) FROM raw_financials) AS filled)
    FROM raw_financials
)
SELECT
    view_name,
    column_name,
    place::INT AS position,
    row_count,
    (filled ->> column_name)::BIGINT AS non_null_count
FROM counts, unnest(json_keys(filled)) WITH ORDINALITY AS named (column_name, place)
