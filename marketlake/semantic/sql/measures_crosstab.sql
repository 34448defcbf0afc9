-- The measures by sector and currency, with the totals along both.
-- uses: group_measures
SELECT path[2] AS sliced_by, path[3] AS sector, path[4] AS currency, * EXCLUDE (path)
FROM group_measures
WHERE path[1] = 'crosstab'
