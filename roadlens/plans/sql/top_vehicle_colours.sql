-- The ten colours with the most unit rows, NA left out, ties to the smaller colour.
SELECT VEH_COLOR_ID, CAST(count(*) AS BIGINT) AS units
FROM crash_units
WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
GROUP BY VEH_COLOR_ID
ORDER BY units DESC, VEH_COLOR_ID ASC
LIMIT 10
