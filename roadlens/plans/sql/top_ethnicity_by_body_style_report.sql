-- Report of analysis code 7: leading (style, ethnicity) pairs without the count.
WITH counts AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS people
  FROM crash_units u
  JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE p.PRSN_ETHNICITY_ID IS NOT NULL AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER')
    AND u.VEH_BODY_STYL_ID IS NOT NULL AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED')
    AND NOT starts_with(u.VEH_BODY_STYL_ID, 'OTHER')
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
), best AS (
  SELECT *, max(people) OVER (PARTITION BY VEH_BODY_STYL_ID) AS top_people FROM counts
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM best WHERE people = top_people
