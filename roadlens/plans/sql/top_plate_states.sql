-- The 25 plate states with the most unit rows, placeholders left out, ties to the smaller state.
SELECT VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS units
FROM crash_units
WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other', 'UN')
GROUP BY VEH_LIC_STATE_ID
ORDER BY units DESC, VEH_LIC_STATE_ID ASC
LIMIT 25
