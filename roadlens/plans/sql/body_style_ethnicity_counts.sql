-- Person and unit pairs per known body style and known ethnicity.
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, CAST(count(*) AS BIGINT) AS people
FROM crash_units u
JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_ETHNICITY_ID IS NOT NULL AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER')
  AND u.VEH_BODY_STYL_ID IS NOT NULL AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED')
  AND NOT starts_with(u.VEH_BODY_STYL_ID, 'OTHER')
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
