-- Top five makes by (unit, speed charge, licensed-class person) triples among common colours and states.
WITH colours AS (
  SELECT VEH_COLOR_ID FROM crash_units
  WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
), states AS (
  SELECT VEH_LIC_STATE_ID FROM crash_units
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other', 'UN')
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC LIMIT 25
)
SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS charges
FROM crash_units u
JOIN crash_charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
  AND contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_CLS_ID IS NOT NULL AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
GROUP BY u.VEH_MAKE_ID
ORDER BY charges DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
