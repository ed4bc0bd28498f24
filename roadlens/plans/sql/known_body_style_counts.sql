-- Unit rows per body style, placeholders and NULL dropped.
SELECT VEH_BODY_STYL_ID, CAST(count(*) AS BIGINT) AS units
FROM crash_units
WHERE VEH_BODY_STYL_ID IS NOT NULL AND VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED')
  AND NOT starts_with(VEH_BODY_STYL_ID, 'OTHER')
GROUP BY VEH_BODY_STYL_ID
