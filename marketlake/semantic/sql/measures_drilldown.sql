-- The measures at every level of index, sector and industry.
-- uses: group_measures
SELECT
    (len(path) - 1)::INT AS level,
    path[2] AS market_index,
    path[3] AS sector,
    path[4] AS industry,
    * EXCLUDE (path)
FROM group_measures
WHERE path[1] = 'hierarchy'
