-- How many companies have each key valuation field.
WITH counts AS (
    SELECT count(*) AS total, count(nullif(isnan(COLUMNS(*)), true))
    FROM (
        SELECT pe_ratio_ttm, price_to_book, dividend_yield, return_on_equity, market_cap
        FROM raw_company_info
    )
)
SELECT column_name, filled, total, filled / nullif(total, 0) AS coverage
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled)
