-- Every dimension row under each slicer value, hierarchy level and crosstab cell it belongs to.
-- uses: dim_security
SELECT ticker, unnest([
    ['all'],
    ['sector', sector],
    ['industry', industry],
    ['country', country],
    ['currency', currency],
    ['exchange', exchange],
    ['market_index', market_index],
    ['hierarchy'],
    ['hierarchy', market_index],
    ['hierarchy', market_index, sector],
    ['hierarchy', market_index, sector, industry],
    ['crosstab', '', NULL, NULL],
    ['crosstab', 'sector', sector, NULL],
    ['crosstab', 'currency', NULL, currency],
    ['crosstab', 'sector,currency', sector, currency]
]) AS path
FROM dim_security
UNION ALL
-- The grand totals exist even without any security.
SELECT NULL, unnest([['all'], ['hierarchy'], ['crosstab', '', NULL, NULL]])
