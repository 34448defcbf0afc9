-- The current bars that break a rule.
-- uses: silver_daily_prices
SELECT
    ticker, date, open, high, low, close, volume,
    concat_ws(
        ',',
        if(high < low, 'high_below_low', NULL),
        if(close IS NULL, 'missing_close', NULL),
        if(volume < 0, 'negative_volume', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'non_positive_price', NULL),
        if(
            high >= low AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high),
            'outside_range',
            NULL
        )
    ) AS reasons
FROM silver_daily_prices
WHERE reasons <> ''
