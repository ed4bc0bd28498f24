-- Unit rows of the ten commonest colours and the 25 commonest plate states, both ranked over all units.
WITH colours AS (
  SELECT VEH_COLOR_ID FROM crash_units
  WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
), states AS (
  SELECT VEH_LIC_STATE_ID FROM crash_units
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other', 'UN')
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC LIMIT 25
)
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_COLOR_ID, VEH_LIC_STATE_ID
FROM crash_units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
