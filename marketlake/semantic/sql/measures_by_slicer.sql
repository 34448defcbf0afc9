-- The measures per slicer value, and overall.
-- uses: group_measures
SELECT path[1] AS slicer, path[2] AS slicer_value, * EXCLUDE (path)
FROM group_measures
WHERE path[1] NOT IN ('hierarchy', 'crosstab')
